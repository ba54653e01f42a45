-- uses: volume_rows
WITH axis AS (
    SELECT product, unnest(range(1, 13))::INT AS month_no
    FROM (SELECT DISTINCT product FROM volume_rows)
)
SELECT product, month_no,
       sum(amount) FILTER (scenario = 'ACTUAL' AND y = 2025) AS actual_2025,
       sum(amount) FILTER (scenario = 'ACTUAL' AND y = 2026) AS actual_2026,
       sum(amount) FILTER (scenario = 'FORECAST 4+8 VF' AND y = 2026) AS revised_2026,
       sum(amount) FILTER (scenario = 'FORECAST 3+9 FINAL' AND y = 2025) AS final_2025,
       sum(amount) FILTER (scenario = 'FORECAST 3+9 FINAL' AND y = 2026) AS final_2026,
       sum(amount) FILTER (scenario = 'PLANO' AND y = 2026) AS plan_2026
FROM axis
LEFT JOIN (SELECT *, yyyymm // 100 AS y, yyyymm % 100 AS month_no FROM volume_rows)
    USING (product, month_no)
GROUP BY ALL
