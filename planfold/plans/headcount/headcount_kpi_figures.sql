-- The headcount report without its narrative, whose wording is free.
-- uses: post_months
WITH monthly AS (
    SELECT territory_id, yyyymm, month_index, sum(staffed)::BIGINT AS actual_heads,
           sum(planned)::BIGINT AS plan_heads
    FROM post_months
    GROUP BY ALL
)
SELECT t.territory_id, t.yyyymm, t.actual_heads, t.plan_heads,
       if(t.plan_heads > 0, t.actual_heads / t.plan_heads, 0) AS attainment,
       t.actual_heads - coalesce(m.actual_heads, 0) AS mom_change,
       if(m.actual_heads > 0, mom_change / m.actual_heads, 0) AS mom_ratio,
       t.actual_heads - coalesce(y.actual_heads, 0) AS yoy_change,
       if(y.actual_heads > 0, yoy_change / y.actual_heads, 0) AS yoy_ratio,
       attainment >= 1 AS on_plan,
       CASE sign(mom_ratio) WHEN 1 THEN 'growth' WHEN -1 THEN 'retraction' ELSE 'stable' END
           AS trend
FROM monthly t
LEFT JOIN monthly m ON m.territory_id = t.territory_id AND m.month_index = t.month_index - 1
LEFT JOIN monthly y ON y.territory_id = t.territory_id AND y.month_index = t.month_index - 12
