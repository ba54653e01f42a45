-- uses: field_cells
WITH metrics AS (
    SELECT column_name AS field_name
    FROM (DESCRIBE unit_economics)
    WHERE ends_with(column_name, '_amt')
    UNION ALL
    SELECT unnest(['sales_tax_amt_device', 'sales_tax_adj_amt_device', 'sales_force_amt_device',
                   'term_cost_amt_blocked'])
), found AS (
    SELECT map_name, field_name, count(amount) AS value_count, sum(amount) AS amount
    FROM (
        SELECT 'UE' AS map_name, field_name, amount FROM field_cells
        UNION ALL SELECT 'UE', field_name, NULL FROM metrics
        UNION ALL SELECT 'CUBE', pnl_slug, amount FROM pnl_cube
    )
    GROUP BY ALL
)
SELECT map_name, field_name,
       CASE
           WHEN f.value_count IS NULL THEN 'unused'
           WHEN line_class IS NULL THEN 'unmapped'
           ELSE 'mapped'
       END AS status,
       line_class, coalesce(f.value_count, 0) AS value_count, coalesce(f.amount, 0) AS amount
FROM found f
FULL JOIN (FROM pnl_mapping WHERE map_name IN ('UE', 'CUBE')) USING (map_name, field_name)
