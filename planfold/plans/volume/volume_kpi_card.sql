-- uses: volume_rows
WITH taken AS (
    SELECT *, bool_or(scenario = 'ACTUAL') OVER (PARTITION BY territory_id, yyyymm) AS has_actual
    FROM volume_rows
    WHERE segment IN ('SMB', 'LONGTAIL') AND yyyymm // 100 = 2026
)
SELECT territory_id,
       sum(if(scenario = 'FORECAST 4+8 VF', amount, 0)) AS forecast_year,
       sum(if(scenario = 'PLANO', amount, 0)) AS plan_year,
       100 * (forecast_year - plan_year)::DOUBLE / nullif(plan_year, 0) AS forecast_vs_plan_pct,
       sum(if(scenario = 'ACTUAL', amount, 0)) AS actual_ytd,
       (count(DISTINCT yyyymm) FILTER (has_actual))::INT AS actual_months,
       sum(if(scenario = 'PLANO' AND has_actual, amount, 0)) AS plan_same_period,
       100 * (actual_ytd - plan_same_period)::DOUBLE / nullif(plan_same_period, 0)
           AS actual_vs_plan_pct
FROM taken
GROUP BY territory_id
