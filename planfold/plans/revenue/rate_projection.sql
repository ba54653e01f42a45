-- uses: volume_rows
WITH rates AS (FROM take_rates WHERE rate <> 0)
SELECT yyyymm, v.segment, v.product, v.pay_method, sum(amount) AS tpv,
       coalesce(p.rate, g.rate, 0) AS rate,
       CASE WHEN p.rate <> 0 THEN 'product' WHEN g.rate <> 0 THEN 'general' ELSE 'none' END
           AS rate_source,
       tpv::DOUBLE * coalesce(p.rate, g.rate, 0) AS revenue
FROM volume_rows v
LEFT JOIN rates p
    ON p.segment = v.segment AND p.pay_method = v.pay_method AND p.product = nullif(v.product, '')
LEFT JOIN rates g ON g.segment = v.segment AND g.pay_method = v.pay_method AND g.product = ''
WHERE scenario = 'ACTUAL' AND v.pay_method <> ''
GROUP BY yyyymm, v.segment, v.product, v.pay_method, p.rate, g.rate
