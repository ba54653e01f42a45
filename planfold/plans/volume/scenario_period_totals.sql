-- uses: volume_rows
WITH cut_overs AS (
    SELECT territory_id, coalesce(max(yyyymm) FILTER (scenario = 'ACTUAL'), 202604) AS closed
    FROM volume_rows
    GROUP BY territory_id
), periods AS (
    SELECT territory_id,
           unnest(['ytd', 'ytg', '2026', '2025']) AS period_key,
           unnest([202601, closed + if(closed % 100 = 12, 89, 1), 202601, 202501]) AS first_month,
           unnest([closed, 202612, 202612, 202512]) AS last_month
    FROM cut_overs
)
SELECT territory_id, scenario, period_key, first_month, last_month, sum(amount) AS amount
FROM volume_rows
JOIN periods USING (territory_id)
WHERE yyyymm BETWEEN first_month AND last_month
GROUP BY ALL
