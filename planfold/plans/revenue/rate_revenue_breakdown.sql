-- uses: rate_projection
SELECT CASE grouping(product, pay_method)
           WHEN 1 THEN 'product_segment' WHEN 2 THEN 'method' ELSE 'total'
       END AS grain,
       product, segment, pay_method, sum(p.tpv) AS tpv,
       sum(if(rate_source = 'none', p.tpv, 0)) AS unpriced_tpv,
       sum(p.revenue) AS revenue,
       100 * sum(p.revenue) / nullif(sum(p.tpv), 0) AS take_rate_pct
FROM rate_projection p
GROUP BY GROUPING SETS ((product, segment), (pay_method), ())
HAVING count(*) > 0
