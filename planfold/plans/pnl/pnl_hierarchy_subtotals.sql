-- uses: pnl_unit_economics
SELECT period_code, site_id,
       (4 - grouping(n1) - grouping(n2) - grouping(n3) - grouping(n4))::INT AS depth,
       n1, n2, n3, n4, sum(amount) AS amount
FROM pnl_unit_economics
WHERE line_class = 'PYL'
GROUP BY period_code, site_id, ROLLUP (n1, n2, n3, n4)
