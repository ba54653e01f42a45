-- uses: export_cells, dictionary
WITH cells AS (
    SELECT territory_id, yyyymm, amount,
           trim(coalesce(cell['PRODUTO_MACRO'], ''), ' ') AS raw_bu,
           trim(coalesce(cell['CUST_SEGMENT_CROSS'], ''), ' ') AS segment,
           trim(coalesce(cell['PRODUTO'], ''), ' ') AS raw_product,
           trim(coalesce(cell['METODO2'], ''), ' ') AS raw_method,
           trim(coalesce(cell['SUB_CANAL_AJUSTADO'], ''), ' ') AS raw_channel,
           trim(coalesce(cell['CARTEIRA'], ''), ' ') AS raw_portfolio
    FROM export_cells
    WHERE feed = 'actual_pivot' AND yyyymm BETWEEN 202501 AND 202604 AND amount <> 0
)
SELECT territory_id, 'actual' AS scenario, yyyymm,
       coalesce(nullif(raw_bu, ''), canonical['pivot/bu/' || raw_product], '') AS bu,
       segment,
       coalesce(canonical['pivot/product/' || raw_product], 'OUTROS') AS product,
       coalesce(canonical['pivot/pay_method/' || raw_method], 'OUTROS') AS pay_method,
       coalesce(canonical['pivot/channel/' || raw_channel], nullif(raw_channel, ''), 'OUTROS')
           AS channel,
       coalesce(canonical['pivot/portfolio/' || raw_portfolio], nullif(raw_portfolio, ''), 'OUTROS')
           AS portfolio,
       sum(amount) AS amount
FROM cells, dictionary
GROUP BY ALL
