-- uses: post_months
WITH monthly AS (
    SELECT territory_id, yyyymm, month_index, (2 - grouping(sub_bu))::INT AS depth, channel, sub_bu,
           sum(staffed)::BIGINT AS actual_heads, sum(planned)::BIGINT AS plan_heads
    FROM post_months
    GROUP BY territory_id, yyyymm, month_index, channel, ROLLUP (sub_bu)
)
SELECT t.* EXCLUDE (month_index), coalesce(p.actual_heads, 0) AS previous_heads,
       if(t.plan_heads > 0, (t.actual_heads - t.plan_heads) / t.plan_heads, 0) AS plan_ratio,
       if(previous_heads > 0, (t.actual_heads - previous_heads) / previous_heads, 0) AS mom_ratio
FROM monthly t
LEFT JOIN monthly p
    ON p.territory_id = t.territory_id AND p.depth = t.depth AND p.month_index = t.month_index - 1
    AND p.channel IS NOT DISTINCT FROM t.channel AND p.sub_bu IS NOT DISTINCT FROM t.sub_bu
WHERE t.yyyymm // 100 = 2026
