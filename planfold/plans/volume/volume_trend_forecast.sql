WITH cells AS (
    SELECT territory_id, coalesce(product, '') AS product, yyyymm, scenario,
           (yyyymm // 100 - 2025) * 12 + yyyymm % 100 - 1 AS t,
           sum(amount)::DECIMAL(38, 6) AS amount
    FROM scenario_facts
    GROUP BY ALL
), fits AS (
    SELECT territory_id, product, count(*)::INT AS months_used,
           regr_intercept(ln(amount), t) AS a, regr_slope(ln(amount), t) AS b
    FROM cells
    WHERE scenario = 'ACTUAL' AND yyyymm BETWEEN 202501 AND 202604 AND amount > 0
    GROUP BY ALL
    HAVING count(*) >= 6
)
SELECT territory_id, product, yyyymm, months_used, exp(b) AS growth_factor,
       exp(a + b * (11 + yyyymm % 100)) AS predicted, amount AS planner_forecast
FROM (SELECT *, unnest(range(202605, 202613))::INT AS yyyymm FROM fits)
LEFT JOIN (FROM cells WHERE scenario = 'FORECAST 4+8 VF') USING (territory_id, product, yyyymm)
