-- uses: export_cells, dictionary
WITH planned AS (
    SELECT territory_id, yyyymm, coalesce(cell['PRODUTO'], '') AS product,
           coalesce(cell['CARTEIRA'], '') AS portfolio, cell['MOP'] AS pay_method, amount
    FROM export_cells
    WHERE feed = 'plan_method' AND yyyymm IS NOT NULL
), records AS (
    SELECT territory_id, scenario, yyyymm, coalesce(product, '') AS product,
           coalesce(portfolio, '') AS portfolio, pay_method, amount
    FROM scenario_facts
    WHERE scenario IN ('ACTUAL', 'FORECAST 4+8', 'FORECAST 4+8 VF')
    UNION ALL
    SELECT territory_id, 'PLANO', yyyymm,
           coalesce(canonical['store/product/' || product], product),
           coalesce(canonical['store/portfolio/' || portfolio], portfolio), pay_method, amount
    FROM planned, dictionary
)
SELECT * EXCLUDE (amount), round_even(sum(r.amount), 2)::DECIMAL(38, 6) AS amount
FROM records r
WHERE pay_method <> '' AND r.amount <> 0
GROUP BY ALL
