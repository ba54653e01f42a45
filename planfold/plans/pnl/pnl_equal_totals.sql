-- uses: cube_rows
WITH totals AS (
    SELECT sub_bu, pnl_slug, line_class, sum(amount)::DECIMAL(38, 6) AS amount
    FROM cube_rows
    WHERE pnl_slug IS NOT NULL
    GROUP BY ALL
)
SELECT t.sub_bu, t.pnl_slug, c.pnl_slug AS control_slug, t.amount
FROM totals t
JOIN totals c ON c.sub_bu IS NOT DISTINCT FROM t.sub_bu AND c.amount = t.amount
WHERE t.amount <> 0 AND c.line_class = 'CONTROL_UE' AND t.line_class IS DISTINCT FROM 'CONTROL_UE'
