-- uses: channel_volume_load
SELECT territory_id, yyyymm, channel,
       sum(amount) FILTER (scenario = 'actual') AS actual_amount,
       sum(amount) FILTER (scenario = 'plan') AS plan_amount,
       actual_amount - plan_amount AS gap,
       100 * gap / nullif(plan_amount, 0) AS variance_pct,
       CASE sign(gap) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral' END
           AS status
FROM channel_volume_load
GROUP BY territory_id, yyyymm, ROLLUP (channel)
