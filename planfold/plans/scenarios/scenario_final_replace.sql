-- uses: forecast_rows
SELECT * FROM scenario_facts WHERE scenario <> 'FORECAST 3+9 FINAL'
UNION ALL
SELECT * FROM forecast_rows WHERE scenario = 'FORECAST 3+9 FINAL'
