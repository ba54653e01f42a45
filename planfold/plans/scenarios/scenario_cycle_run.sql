-- The revision brings all that is stored by then to cents; the final forecast comes after it.
-- uses: scenario_store_build, forecast_rows
WITH store AS (
    SELECT territory_id, scenario, yyyymm,
           if(scenario = 'FORECAST 3+9 FINAL', amount, round_even(amount, 2)::DECIMAL(38, 6))
               AS stored
    FROM (FROM scenario_store_build UNION ALL FROM forecast_rows)
)
SELECT territory_id, scenario, yyyymm, count(*) AS row_count, sum(stored) AS amount,
       count(*) FILTER (stored <> 0) AS extract_rows
FROM store
GROUP BY ALL
