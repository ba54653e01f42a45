-- Twelve rows per post, with missing heads as 0.
SELECT territory_id, fiscal_year, channel, sub_bu, job_title, job_role,
       (fiscal_year * 100 + m)::INT AS yyyymm, fiscal_year * 12 + m AS month_index,
       coalesce(actual_heads[m], 0) AS staffed, coalesce(plan_heads[m], 0) AS planned
FROM (SELECT *, unnest(range(1, 13)) AS m FROM headcount_vectors)
