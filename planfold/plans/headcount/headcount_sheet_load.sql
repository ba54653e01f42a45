-- uses: headcount_sheet_cells
SELECT territory_id, channel, sub_bu, job_title, yyyymm,
       sum(if(is_plan, heads, 0)) AS plan_heads, sum(if(is_plan, 0, heads)) AS actual_heads
FROM headcount_sheet_cells
GROUP BY ALL
