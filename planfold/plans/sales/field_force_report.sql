-- uses: field_force_load
WITH sheet AS (
    FROM field_force_load
    WHERE territory_id IN (
        SELECT territory_id FROM field_force_rows GROUP BY ALL HAVING count(*) >= 4
    )
), overrides AS (
    SELECT * EXCLUDE (kind) FROM manual_figures WHERE kind = 'override'
), completed AS (
    FROM sheet
    UNION ALL
    SELECT * EXCLUDE (kind)
    FROM manual_figures ANTI JOIN sheet USING (territory_id, metric_code, team)
    WHERE kind = 'default'
), figures AS (
    FROM overrides
    UNION ALL
    FROM completed ANTI JOIN overrides USING (territory_id, metric_code, scenario, team, yyyymm)
), grid AS (
    SELECT *, unnest(range(202506, 202513) || range(202601, 202606))::INT AS yyyymm
    FROM (SELECT DISTINCT territory_id, unnest(['FDVP', 'FDVT']) AS team FROM figures)
)
SELECT territory_id, team, yyyymm,
       if(
           team = 'FDVP',
           abs(sum(if(code IN ('INV_PP R', 'INV_V R'), amount, 0))),
           -sum(if(code = 'INV_TP R', amount, 0))
       ) / 1e6 AS spend_m,
       sum(if(code = 'TPV R', amount, 0)) / 1e6 AS volume_m,
       sum(if(code = 'TMED R', amount, 0)) / 1e3 AS mean_volume_k,
       sum(if(code = 'NS R', amount, 0)) / 1e3 AS new_sellers_k,
       floor(sum(if(code = 'HC R', amount, 0)) + 0.5)::BIGINT AS headcount,
       floor(sum(if(code = 'HC P', amount, 0)) + 0.5)::BIGINT AS headcount_plan,
       coalesce(
           max(amount) FILTER (code = 'HC_PCT R'),
           if(headcount_plan > 0, 100 * headcount / headcount_plan, 0)
       ) AS attainment_pct
FROM grid
LEFT JOIN (SELECT *, metric_code || ' ' || scenario AS code FROM figures)
    USING (territory_id, team, yyyymm)
GROUP BY territory_id, team, yyyymm
