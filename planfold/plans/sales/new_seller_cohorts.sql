WITH sales AS (
    SELECT site_id, seller_id, tpv::DECIMAL(38, 6) AS tpv,
           min(ue_date) OVER (PARTITION BY site_id, seller_id) AS first_date,
           date_diff('month', first_date, ue_date) AS age
    FROM unit_economics u
    WHERE seller_id IS NOT NULL AND ue_date IS NOT NULL AND u.tpv > 0
)
SELECT site_id, strftime(first_date, '%Y%m')::INT AS yyyymm,
       count(DISTINCT seller_id) AS new_sellers,
       sum(if(age = 0, tpv, 0)) AS tpv_m0, sum(if(age = 1, tpv, 0)) AS tpv_m1,
       count(DISTINCT seller_id) FILTER (age = 1) AS active_m1,
       tpv_m0::DOUBLE / new_sellers AS mean_tpv_m0
FROM sales
GROUP BY site_id, yyyymm
