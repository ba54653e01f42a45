-- uses: field_cells
WITH stored AS (
    SELECT year(ue_date) || 'Q' || quarter(ue_date) AS run_quarter,
           period_code, site_id, bu, sub_bu, product, field_name, sum(amount) AS amount
    FROM field_cells
    WHERE in_range
    GROUP BY ALL
)
SELECT run_quarter, period_code, coalesce(m.line_class, 'RESIDUAL') AS line_class,
       count(*) AS row_count, sum(s.amount) AS amount
FROM stored s
LEFT JOIN pnl_mapping m ON m.map_name = 'UE' AND m.field_name = s.field_name
WHERE s.amount <> 0
GROUP BY ALL
