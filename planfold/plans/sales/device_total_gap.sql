-- uses: device_sides
WITH marked AS (
    SELECT *, count(DISTINCT side) OVER (PARTITION BY territory_id, yyyymm) = 2 AS shared,
           if(side = 'actual', units, 0) AS sold, if(side = 'plan', units, 0) AS planned
    FROM device_sides
)
SELECT territory_id, sum(sold) AS actual_units, sum(planned) AS plan_units,
       coalesce(100 * (actual_units - plan_units) / nullif(plan_units, 0), 0) AS gap_pct,
       (count(DISTINCT yyyymm) FILTER (shared))::INT AS shared_months,
       coalesce(
           100 * sum(sold - planned) FILTER (shared) / nullif(sum(planned) FILTER (shared), 0), 0
       ) AS shared_gap_pct
FROM marked
GROUP BY territory_id
