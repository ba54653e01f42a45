-- uses: volume_rows
WITH taken AS (
    SELECT *, bool_or(scenario = 'ACTUAL') OVER (PARTITION BY territory_id, yyyymm) AS has_actual
    FROM volume_rows
    WHERE pay_method <> '' AND yyyymm // 100 = 2026
        AND scenario IN ('ACTUAL', 'FORECAST 4+8 VF', 'PLANO')
)
SELECT territory_id, pay_method,
       sum(if(has_actual AND scenario = 'ACTUAL', amount, 0)) AS actual_amount,
       sum(if(has_actual AND scenario = 'FORECAST 4+8 VF', amount, 0)) AS forecast_amount,
       sum(if(has_actual AND scenario = 'PLANO', amount, 0)) AS plan_amount
FROM taken
GROUP BY ALL
