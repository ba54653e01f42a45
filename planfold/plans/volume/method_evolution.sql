-- uses: volume_rows
WITH leaders AS (
    SELECT pay_method, row_number() OVER (ORDER BY sum(amount) DESC, pay_method)::INT AS method_rank
    FROM volume_rows
    WHERE pay_method <> '' AND yyyymm // 100 = 2026 AND scenario = 'FORECAST 4+8 VF'
    GROUP BY pay_method
    QUALIFY method_rank <= 5
)
SELECT pay_method, yyyymm, method_rank,
       sum(amount) FILTER (scenario = 'FORECAST 4+8 VF') AS forecast_amount,
       sum(amount) FILTER (scenario = 'PLANO') AS plan_amount,
       forecast_amount - plan_amount AS gap
FROM (SELECT *, unnest(range(202601, 202613))::INT AS yyyymm FROM leaders)
LEFT JOIN volume_rows USING (pay_method, yyyymm)
GROUP BY pay_method, yyyymm, method_rank
