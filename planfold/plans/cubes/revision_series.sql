-- The forecast's series as each territory's current revision file has them.
-- uses: export_cells, dictionary
WITH refreshed AS (
    SELECT territory_id FROM export_headers WHERE is_current AND feed = 'revision'
), spelled AS (
    SELECT territory_id, yyyymm, amount,
           unnest([
               ['total', '', ''], ['by_bu', 'bu', cell['BU']],
               ['by_segment', 'segment', cell['SEG_OFICIAL']],
               ['by_product', 'product', cell['PRODUTO']],
               ['by_mop', 'pay_method', lower(cell['MEIO_PAGO'])],
               ['by_canal', 'channel', cell['CANAL']],
               ['by_carteira', 'portfolio', upper(cell['CARTEIRA'])]
           ]) AS entry
    FROM export_cells
    WHERE feed = 'revision' AND trim(cell['P&L'], ' ') = 'TPV' AND yyyymm BETWEEN 202501 AND 202612
    UNION ALL
    SELECT territory_id, 202501, 0, ['total', '', ''] FROM refreshed
), monthly AS (
    SELECT territory_id, entry[1] AS grain,
           canonical[concat('refresh/', entry[2], '/', trim(entry[3], ' '))] AS key1,
           yyyymm, round_even(sum(amount), 0)::DOUBLE AS amount
    FROM spelled JOIN refreshed USING (territory_id), dictionary
    GROUP BY ALL
), gathered AS (
    SELECT territory_id, grain, key1, map_from_entries(list((yyyymm, amount))) AS by_month
    FROM monthly
    GROUP BY territory_id, grain, key1
    HAVING grain = 'total' OR key1 NOT IN ('', 'OUTROS') AND bool_or(amount <> 0)
)
SELECT territory_id, 'f48' AS scenario, grain, coalesce(key1, '') AS key1,
       [coalesce(by_month[m], 0) FOR m IN range(202501, 202513) || range(202601, 202613)]
           AS amounts
FROM gathered
