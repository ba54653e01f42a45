WITH cells AS (
    SELECT period_code, site_id, volume_segment, field_name,
           coalesce(cell, 0)::DECIMAL(38, 6) AS amount
    FROM unit_economics UNPIVOT INCLUDE NULLS (
        cell FOR field_name IN (sales_tax_amt, sales_tax_adj_amt, sales_force_amt)
    )
    WHERE ue_date BETWEEN DATE '2024-01-01' AND DATE '2026-09-14'
)
SELECT period_code, site_id, field_name,
       sum(if(volume_segment = 'Device Sale', amount, 0)) AS device_amount,
       sum(if(volume_segment <> 'Device Sale', amount, 0)) AS other_amount,
       sum(if(volume_segment IS NULL, amount, 0)) AS unassigned_amount,
       sum(amount) AS total_amount
FROM cells
GROUP BY ALL
