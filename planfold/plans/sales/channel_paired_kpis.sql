-- uses: channel_volume_load
WITH pairs AS (
    SELECT territory_id, yyyymm, a.amount AS actual, coalesce(p.amount, 0) AS planned,
           unnest(if(yyyymm % 100 > 2, ['all', 'from_march'], ['all'])) AS month_view
    FROM channel_volume_load a
    LEFT JOIN (FROM channel_volume_load WHERE scenario = 'plan') p
        USING (territory_id, channel, lifecycle, yyyymm)
    WHERE a.scenario = 'actual' AND a.amount IS NOT NULL
)
SELECT territory_id, yyyymm // 100 AS fiscal_year, month_view, count(*) AS pair_count,
       sum(actual) AS actual_total, sum(planned) AS plan_total,
       100 * (actual_total / nullif(plan_total, 0) - 1) AS variance_pct,
       CASE
           WHEN variance_pct IS NULL THEN 'none'
           WHEN variance_pct > 0 THEN 'positive'
           ELSE 'negative'
       END AS status,
       coalesce(printf('%+.1f%%', variance_pct), '-') AS variance_text
FROM pairs
GROUP BY territory_id, fiscal_year, month_view
