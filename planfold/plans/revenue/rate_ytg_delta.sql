-- uses: volume_rows, rate_resolution
WITH to_go AS (
    SELECT territory_id, scenario, segment, product, pay_method, sum(amount)::DOUBLE AS tpv
    FROM volume_rows
    WHERE scenario IN ('FORECAST 4+8 VF', 'PLANO') AND yyyymm BETWEEN 202605 AND 202612
    GROUP BY ALL
)
SELECT territory_id,
       sum(if(scenario = 'PLANO', 0, tpv * rate)) AS forecast_revenue,
       sum(if(scenario = 'PLANO', tpv * rate, 0)) AS plan_revenue,
       forecast_revenue - plan_revenue AS delta,
       100 * delta / nullif(plan_revenue, 0) AS delta_pct
FROM to_go
JOIN rate_resolution USING (segment, product, pay_method)
GROUP BY territory_id
