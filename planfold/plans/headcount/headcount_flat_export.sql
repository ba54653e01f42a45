SELECT territory_id, channel, sub_bu, job_title, coalesce(actual_heads[12], 0) AS actual_heads,
       coalesce(plan_heads[12], 0) AS plan_heads
FROM headcount_vectors
WHERE fiscal_year = 2026
