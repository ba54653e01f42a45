-- uses: translated_scenario_rows
SELECT territory_id, scenario, yyyymm, product, export_id, count(*) AS row_count,
       sum(amount) AS amount
FROM translated_scenario_rows
GROUP BY ALL
