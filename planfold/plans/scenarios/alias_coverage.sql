-- uses: delivered_scenario_rows, dictionary
WITH spellings AS (
    SELECT dim_name, scenario, raw_value, count(*) AS row_count, sum(amount) AS amount
    FROM delivered_scenario_rows UNPIVOT (raw_value FOR dim_name IN (product, portfolio))
    GROUP BY ALL
)
SELECT dim_name, scenario, raw_value,
       canonical[concat_ws('/', 'store', dim_name, raw_value)] IS NOT NULL AS known,
       if(known, NULL, canonical[concat_ws('/', 'store', dim_name, upper(trim(raw_value, ' ')))])
           AS suggestion,
       row_count, amount
FROM spellings, dictionary
