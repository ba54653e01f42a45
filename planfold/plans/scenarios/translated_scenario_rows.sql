-- uses: delivered_scenario_rows, dictionary
SELECT r.* REPLACE (
    coalesce(canonical['store/product/' || r.product], r.product) AS product,
    coalesce(canonical['store/portfolio/' || r.portfolio], r.portfolio) AS portfolio
)
FROM delivered_scenario_rows r, dictionary
