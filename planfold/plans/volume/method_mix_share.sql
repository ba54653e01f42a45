-- uses: volume_rows, dictionary
WITH labelled AS (
    SELECT scenario, yyyymm, amount,
           coalesce(canonical['display/pay_method/' || pay_method], pay_method) AS method_label,
           coalesce(canonical['display/scenario/' || scenario], scenario) AS scenario_label
    FROM volume_rows, dictionary
    WHERE pay_method <> ''
), this_year AS (
    FROM labelled WHERE yyyymm // 100 = 2026
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT method_label) FROM labelled)) AS method_label
    FROM (SELECT scenario, scenario_label, sum(amount) AS total FROM this_year GROUP BY ALL)
), sums AS (
    SELECT scenario, method_label, scenario_label, total, coalesce(sum(amount), 0) AS amount
    FROM grid
    LEFT JOIN this_year USING (scenario, scenario_label, method_label)
    GROUP BY ALL
)
SELECT * EXCLUDE (total),
       if(total > 0, floor((1000 * amount)::DOUBLE / total + 0.5) / 10, 0) AS share_pct
FROM sums
