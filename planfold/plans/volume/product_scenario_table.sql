-- uses: volume_rows
SELECT territory_id, product, portfolio,
       sum(if(scenario = 'ACTUAL', amount, 0)) AS actual_amount,
       sum(if(scenario = 'FORECAST 4+8 VF', amount, 0)) AS forecast_amount,
       sum(if(scenario = 'PLANO', amount, 0)) AS plan_amount,
       forecast_amount - plan_amount AS forecast_gap
FROM volume_rows
WHERE yyyymm // 100 = 2026 AND scenario IN ('ACTUAL', 'FORECAST 4+8 VF', 'PLANO')
GROUP BY territory_id, product, portfolio
