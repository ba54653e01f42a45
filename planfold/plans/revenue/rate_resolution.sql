WITH combinations AS (
    SELECT DISTINCT coalesce(segment, '') AS segment, coalesce(product, '') AS product, pay_method
    FROM scenario_facts
    WHERE pay_method <> ''
), offers AS (
    SELECT c.*, r.rate, r.segment = c.segment AS is_own, r.product = '' AS is_general,
           list_position(['SMB', 'BIG SELLERS', 'LONGTAIL'], r.segment) AS seniority,
           c.segment = '' AND c.product <> '' AND seniority > 0 AND r.rate > 0 AS averaged
    FROM combinations c
    LEFT JOIN take_rates r
        ON r.pay_method = c.pay_method AND r.product IN (c.product, '') AND r.rate <> 0
), candidates AS (
    SELECT segment, product, pay_method,
           first(rate ORDER BY is_general) FILTER (is_own) AS own,
           avg(rate) FILTER (averaged AND NOT is_general) AS mean_product,
           avg(rate) FILTER (averaged AND is_general) AS mean_general,
           first(rate ORDER BY seniority, is_general) FILTER (seniority > 0) AS borrowed
    FROM offers
    GROUP BY ALL
)
SELECT segment, product, pay_method, coalesce(own, mean_product, mean_general, borrowed, 0) AS rate,
       CASE
           WHEN own IS NOT NULL THEN 'own'
           WHEN mean_product IS NOT NULL THEN 'mean_product'
           WHEN mean_general IS NOT NULL THEN 'mean_general'
           WHEN borrowed IS NOT NULL THEN 'borrowed'
           ELSE 'none'
       END AS rate_source
FROM candidates
