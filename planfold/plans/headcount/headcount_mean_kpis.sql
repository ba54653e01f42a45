-- uses: post_months
WITH roles AS (
    SELECT territory_id, fiscal_year, trim(coalesce(job_role, ''), ' ') AS job_role,
           sum(staffed) AS staffed, sum(planned) AS planned
    FROM post_months
    WHERE trim(concat(channel, job_title), ' ') <> ''
    GROUP BY ALL
)
SELECT territory_id, fiscal_year, job_role, planned / 12 AS mean_plan, staffed / 12 AS mean_actual,
       (staffed - planned) / 12 AS mean_gap,
       if(planned > 0, 100 * staffed / planned, 0) AS attainment_pct,
       CASE sign(mean_gap) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END
           AS status
FROM roles
