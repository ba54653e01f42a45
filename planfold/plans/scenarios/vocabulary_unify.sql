WITH RECURSIVE entries AS (
    FROM dim_aliases
    WHERE dim_name IN ('product', 'portfolio', 'channel', 'pay_method') AND vocabulary <> 'display'
        AND raw_value NOT IN ('', '-', 'OUTROS') AND canonical NOT IN ('', '-', 'OUTROS')
), links AS (
    SELECT dim_name, raw_value AS a, canonical AS b FROM entries
    UNION
    SELECT dim_name, canonical, raw_value FROM entries
), reach AS (
    SELECT DISTINCT dim_name, a AS spelling, a AS reached FROM links
    UNION
    SELECT r.dim_name, r.spelling, l.b
    FROM reach r
    JOIN links l ON l.dim_name = r.dim_name AND l.a = r.reached
), volume AS (
    SELECT dim_name, spelling, sum(amount) AS stored
    FROM scenario_facts UNPIVOT (spelling FOR dim_name IN (product, portfolio, channel, pay_method))
    GROUP BY ALL
)
SELECT dim_name, spelling, min(reached) AS group_name, count(*)::INT AS group_size,
       count(is_target)::INT AS target_count,
       coalesce(any_value(stored), 0)::DECIMAL(38, 6) AS amount
FROM reach
LEFT JOIN (SELECT DISTINCT dim_name, canonical AS reached, true AS is_target FROM entries)
    USING (dim_name, reached)
LEFT JOIN volume USING (dim_name, spelling)
GROUP BY ALL
