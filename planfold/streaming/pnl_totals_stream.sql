-- uses: pnl_unit_economics
SELECT period_code, site_id, line_class, n1, sum(amount) AS amount
FROM pnl_unit_economics
GROUP BY ALL
HAVING sum(amount) <> 0
