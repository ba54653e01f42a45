WITH listed AS (
    SELECT DISTINCT territory_id,
           unnest([f.scenario, 'ACTUAL', 'PLANO', 'FORECAST 4+8 VF']) AS scenario
    FROM scenario_facts f
)
SELECT territory_id, scenario, count(yyyymm) AS row_count,
       count(yyyymm) FILTER (coalesce(amount, 0) = 0) AS empty_rows,
       min(yyyymm) AS first_month, max(yyyymm) AS last_month,
       coalesce((last_month // 100 - first_month // 100) * 12 + last_month % 100
           - first_month % 100 + 1 - count(DISTINCT yyyymm), 0)::INT AS missing_months,
       coalesce(list(DISTINCT product ORDER BY product) FILTER (product <> ''), []) AS products,
       CASE
           WHEN row_count = 0 THEN 'absent'
           WHEN scenario = 'FORECAST 3+9' THEN 'outdated'
           ELSE 'ok'
       END AS status
FROM listed
LEFT JOIN scenario_facts USING (territory_id, scenario)
GROUP BY territory_id, scenario
