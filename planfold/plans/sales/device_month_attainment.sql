-- uses: device_sides
SELECT territory_id, (2 - grouping(channel) - grouping(model))::INT AS depth, channel, model,
       sum(if(side = 'actual', units, 0)) AS actual_units,
       sum(if(side = 'plan', units, 0)) AS plan_units,
       actual_units - plan_units AS gap,
       coalesce(100 * actual_units / nullif(plan_units, 0), 0) AS attainment_pct,
       attainment_pct >= 100 AS on_plan
FROM device_sides
WHERE yyyymm = 202601
GROUP BY territory_id, ROLLUP (channel, model)
