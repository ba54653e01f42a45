-- uses: scenario_cube_build, revision_series
WITH series AS (
    FROM scenario_cube_build
    WHERE scenario <> 'f48' OR territory_id NOT IN (SELECT territory_id FROM revision_series)
    UNION ALL
    SELECT territory_id, scenario, grain, key1, '', amounts::BIGINT[] FROM revision_series
    WHERE territory_id IN (SELECT territory_id FROM scenario_cube_build)
), cells AS (
    SELECT * EXCLUDE (amounts),
           unnest(range(202501, 202513) || range(202601, 202613))::INT AS yyyymm,
           unnest(amounts)::DECIMAL(38, 6) AS amount,
           CASE WHEN grain LIKE 'by_bu_by%' THEN 'by_bu'
                WHEN grain = 'by_seg_by_mop' THEN 'by_segment'
                WHEN grain <> 'total' THEN 'total' END AS parent,
           if(parent = 'total', '', key1) AS parent_key
    FROM series
)
SELECT c.* EXCLUDE (parent, parent_key),
       CASE WHEN c.parent IS NOT NULL THEN coalesce(p.amount, 0) END AS parent_amount,
       parent_amount - sum(c.amount) OVER (
           PARTITION BY c.territory_id, c.scenario, c.yyyymm, c.grain, c.parent_key
       ) AS unassigned
FROM cells c
LEFT JOIN cells p
    ON p.territory_id = c.territory_id AND p.scenario = c.scenario AND p.yyyymm = c.yyyymm
    AND p.grain = c.parent AND p.key1 = c.parent_key
