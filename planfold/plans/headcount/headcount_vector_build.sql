-- uses: headcount_sheet_cells
WITH monthly AS (
    SELECT territory_id, yyyymm // 100 AS fiscal_year, channel, sub_bu, job_title, job_role,
           variable_pay, m,
           floor(sum(if(is_plan AND yyyymm % 100 = m, heads, 0)) + 0.5)::INT AS planned,
           floor(sum(if(NOT is_plan AND yyyymm % 100 = m, heads, 0)) + 0.5)::INT AS staffed
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM headcount_sheet_cells)
    GROUP BY ALL
)
SELECT * EXCLUDE (m, planned, staffed), list(planned ORDER BY m) AS plan_heads,
       list(staffed ORDER BY m) AS actual_heads
FROM monthly
GROUP BY ALL
