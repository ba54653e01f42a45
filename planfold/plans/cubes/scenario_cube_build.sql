-- uses: actual_pivot_load, version_export_load
WITH cells AS (
    FROM actual_pivot_load
    UNION ALL
    FROM version_export_load
    UNION ALL
    SELECT a.* REPLACE (borrower AS scenario, if(a.bu = 'QR', 'QR SELLERS', a.bu) AS bu)
    FROM actual_pivot_load a
    JOIN (VALUES ('f39', 202603), ('f48', 202604)) splices(borrower, last_month)
        ON yyyymm BETWEEN 202601 AND last_month
), keyed AS (
    SELECT territory_id, scenario, yyyymm, amount,
           unnest([
               ['total'], ['by_bu', bu], ['by_segment', segment], ['by_product', product],
               ['by_mop', pay_method], ['by_canal', channel], ['by_carteira', portfolio],
               ['by_bu_by_seg', bu, segment], ['by_bu_by_mop', bu, pay_method],
               ['by_seg_by_mop', segment, pay_method]
           ]) AS series
    FROM cells
), monthly AS (
    SELECT territory_id, scenario, series, yyyymm, round_even(sum(amount), 0)::BIGINT AS amount
    FROM keyed
    WHERE NOT list_contains(series, '')
    GROUP BY ALL
), gathered AS (
    SELECT territory_id, scenario, series, map_from_entries(list((yyyymm, amount))) AS by_month
    FROM monthly
    GROUP BY territory_id, scenario, series
    HAVING series = ['total'] OR bool_or(amount <> 0)
)
SELECT territory_id, scenario, series[1] AS grain, coalesce(series[2], '') AS key1,
       coalesce(series[3], '') AS key2,
       [coalesce(by_month[m], 0) FOR m IN range(202501, 202513) || range(202601, 202613)]
           AS amounts
FROM gathered
