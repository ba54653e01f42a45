WITH facts AS (
    FROM scenario_facts WHERE yyyymm // 100 = 2026 AND amount IS NOT NULL
), versions AS (
    SELECT DISTINCT territory_id, scenario,
           if(scenario = 'PLANO', '0', regexp_extract(scenario, '\d+'))::INT AS actual_months
    FROM facts
    WHERE scenario = 'PLANO' OR scenario SIMILAR TO 'FORECAST \d+\+\d+( .*)?'
)
SELECT territory_id, v.scenario, yyyymm, coalesce(product, '') AS product,
       coalesce(segment, '') AS segment, coalesce(channel, '') AS channel,
       if(f.scenario = 'ACTUAL', 'actual', 'forecast') AS origin,
       sum(amount)::DECIMAL(38, 6) AS amount
FROM versions v
JOIN facts f USING (territory_id)
WHERE if(
    yyyymm % 100 <= actual_months,
    f.scenario = 'ACTUAL' AND yyyymm <= 202604,
    f.scenario = v.scenario
)
GROUP BY ALL
