-- uses: field_cells
WITH figures AS (
    SELECT period_code, site_id, bu, sub_bu, product, field_name,
           nullif(sum(amount) FILTER (loaded_at < TIMESTAMP '2026-07-01'), 0) AS amount_before,
           nullif(sum(amount), 0) AS amount_after
    FROM field_cells
    WHERE in_range
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN amount_before IS NULL THEN 'inserted'
           WHEN amount_after IS NULL THEN 'deleted'
           ELSE 'updated'
       END AS change_kind
FROM figures
WHERE amount_before IS DISTINCT FROM amount_after
