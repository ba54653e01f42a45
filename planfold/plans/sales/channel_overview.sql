-- uses: channel_volume_load
SELECT yyyymm, channel,
       sum(amount) FILTER (scenario = 'actual') AS actual_amount,
       sum(amount) FILTER (scenario = 'plan') AS plan_amount,
       actual_amount / nullif(plan_amount, 0) AS attainment
FROM channel_volume_load
GROUP BY yyyymm, ROLLUP (channel)
