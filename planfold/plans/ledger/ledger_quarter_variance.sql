-- uses: reported_postings
WITH quarters AS (
    SELECT yyyymm // 100 AS fiscal_year, quarter_name, sub_bu, mng1, mng2,
           sum(cents) FILTER (scenario = 'Realizado') AS actual_amount,
           sum(cents) FILTER (scenario = 'Plan') AS plan_amount,
           sum(cents) FILTER (scenario = 'Forecast') AS forecast_amount
    FROM (
        SELECT *, amount::DECIMAL(34, 2)::DECIMAL(38, 6) AS cents
        FROM reported_postings
        WHERE isfinite(amount) AND scenario IN ('Realizado', 'Plan', 'Forecast')
    )
    GROUP BY ALL
)
SELECT *, coalesce(actual_amount, 0) - coalesce(plan_amount, 0) AS gap,
       actual_amount::DOUBLE / nullif(plan_amount, 0) AS attainment
FROM quarters
