-- The store rows that the current revision and final exports yield.
-- uses: export_cells, dictionary
WITH named AS (
    SELECT feed, territory_id, yyyymm, amount, cell,
           coalesce(cell['PRODUTO'], '') AS raw_product,
           coalesce(cell['PORTFOLIO'], '') AS raw_portfolio,
           coalesce(canonical['revision/product/' || raw_product], raw_product) AS product,
           coalesce(canonical['revision/portfolio/' || raw_portfolio], raw_portfolio) AS portfolio,
           coalesce(cell['CANAL'], '') AS channel
    FROM export_cells, dictionary
    WHERE (feed = 'final' OR feed = 'revision' AND yyyymm >= 202601)
        AND cell['P&L'] = 'TPV' AND amount <> 0
)
SELECT territory_id, if(feed = 'final', 'FORECAST 3+9 FINAL', 'FORECAST 4+8 VF') AS scenario,
       yyyymm,
       if(feed = 'final' AND product = '-', '', product) AS product,
       if(feed = 'final' AND portfolio = '-', '', portfolio) AS portfolio,
       if(feed = 'final' AND channel = '-', '', channel) AS channel,
       '' AS sub_channel, coalesce(cell['SEG_OFICIAL'], '') AS segment, '' AS lifecycle,
       '' AS kind, coalesce(cell['BU'], '') AS bu,
       upper(coalesce(cell['MEIO_PAGO'], '')) AS pay_method, '' AS release_schema,
       coalesce(cell['TIPO_CREDITO'], '') AS financing_type,
       coalesce(cell['PARCELA_AGROUP'], '') AS instalments, amount
FROM named
