-- uses: device_sides
WITH entries AS (
    SELECT *,
           CASE
               WHEN side = 'actual' THEN 'actual'
               WHEN count(*) OVER (PARTITION BY territory_id, yyyymm) = 2 THEN 'plano_overlap'
               ELSE 'plano'
           END AS phase
    FROM (SELECT DISTINCT territory_id, yyyymm, side FROM device_sides)
), channels AS (
    SELECT DISTINCT territory_id, unnest([s.channel, NULL]) AS channel FROM device_sides s
)
SELECT e.territory_id, e.yyyymm, phase, c.channel,
       string_split('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' ')[e.yyyymm % 100]
           || '/' || (e.yyyymm::VARCHAR)[3:4] AS month_label,
       sum(units) AS units
FROM entries e
JOIN channels c ON c.territory_id = e.territory_id
LEFT JOIN device_sides s
    ON s.territory_id = e.territory_id AND s.yyyymm = e.yyyymm AND s.side = e.side
    AND s.channel = coalesce(c.channel, s.channel)
GROUP BY ALL
