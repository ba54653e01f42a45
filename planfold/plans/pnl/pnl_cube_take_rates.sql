-- uses: cube_rows
WITH sums AS (
    SELECT yyyymm, segment, pay_method,
           sum(if(pnl_slug = 'TPV', amount, 0))::DECIMAL(38, 6) AS tpv,
           sum(if(pnl_slug = 'TPN', amount, 0))::DECIMAL(38, 6) AS tpn,
           sum(if(line_class = 'PYL' AND coalesce(basis, 'ECONOMIC') = 'ECONOMIC'
                      AND n1[1] IN ('A', 'B'), amount, 0))::DECIMAL(38, 6) AS net_revenue
    FROM (SELECT * REPLACE (coalesce(amount, 0) AS amount) FROM cube_rows)
    GROUP BY ALL
)
SELECT *, 100 * net_revenue::DOUBLE / nullif(tpv, 0) AS take_rate_pct,
       tpv::DOUBLE / nullif(tpn, 0) AS mean_ticket
FROM sums
