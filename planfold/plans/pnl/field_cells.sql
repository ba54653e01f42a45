-- Every non-null metric cell of the operations, under the field that it counts as.
SELECT ue_date, loaded_at, period_code, site_id, bu, sub_bu, product, amount,
       CASE
           WHEN metric IN ('sales_tax_amt', 'sales_tax_adj_amt', 'sales_force_amt')
               AND volume_segment = 'Device Sale' THEN metric || '_device'
           WHEN metric = 'term_cost_amt' AND site_id = 'S01' AND product = 'DEBIT CARD'
               THEN metric || '_blocked'
           ELSE metric
       END AS field_name,
       ue_date BETWEEN DATE '2024-01-01' AND DATE '2026-09-14' AS in_range
FROM (
    SELECT ue_date, loaded_at, period_code, site_id, bu, sub_bu, product, volume_segment,
           CAST(COLUMNS('_amt$') AS DECIMAL(38, 6))
    FROM unit_economics
) UNPIVOT (amount FOR metric IN (COLUMNS('_amt$')))
