WITH cells AS (
    SELECT territory_id, coalesce(product, '') AS product, yyyymm, scenario, sum(amount) AS amount
    FROM scenario_facts f
    WHERE yyyymm BETWEEN 202601 AND 202604 AND f.amount IS NOT NULL
    GROUP BY ALL
)
SELECT s.scenario, product, count(*) AS pair_count, sum(a.amount)::DECIMAL(38, 6) AS actual_amount,
       sum(s.amount - a.amount)::DOUBLE / nullif(sum(abs(a.amount)), 0) AS bias,
       sum(abs(s.amount - a.amount))::DOUBLE / nullif(sum(abs(a.amount)), 0) AS abs_error
FROM cells s
JOIN cells a USING (territory_id, product, yyyymm)
WHERE s.scenario <> 'ACTUAL' AND a.scenario = 'ACTUAL'
GROUP BY ALL
