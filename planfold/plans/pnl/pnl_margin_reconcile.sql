-- uses: pnl_unit_economics
WITH margins AS (
    SELECT period_code, site_id, margin,
           sum(if(line_class = 'PYL' AND starts_with(n1, margin), amount, 0)) AS lines_amount,
           sum(if(line_class = 'CONTROL_UE' AND line_no = margin || '.', amount, 0))
               AS control_amount,
           sum(if(line_class = 'RESIDUAL', amount, 0)) AS residual
    FROM (SELECT *, unnest(['A', 'B', 'C', 'D', 'E', 'F', 'H']) AS margin FROM pnl_unit_economics)
    GROUP BY ALL
), walk AS (
    SELECT *,
           sum(lines_amount) OVER (PARTITION BY period_code, site_id ORDER BY margin) AS cumulative
    FROM margins
)
SELECT period_code, site_id, margin, lines_amount, cumulative, control_amount,
       control_amount - cumulative AS difference, residual,
       CASE difference WHEN 0 THEN 'matched' WHEN residual THEN 'explained' ELSE 'open' END
           AS status
FROM walk
