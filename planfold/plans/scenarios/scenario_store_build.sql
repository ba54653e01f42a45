-- uses: translated_scenario_rows
SELECT * EXCLUDE (export_id) FROM translated_scenario_rows
