-- uses: document_scenarios, document_series
WITH totals AS (
    SELECT territory_id, scenario, grain, unnest(months) AS yyyymm,
           unnest((grains->'total')::DOUBLE[]) AS total
    FROM (SELECT *, unnest(['by_bu', 'by_segment']) AS grain FROM document_scenarios)
), parts AS (
    SELECT territory_id, scenario, grain, key1, unnest(months) AS yyyymm, unnest(amounts) AS part
    FROM document_series
)
SELECT territory_id, scenario, grain, yyyymm,
       coalesce(total, 0)::DECIMAL(34, 2)::DECIMAL(38, 6) AS total_amount,
       sum(coalesce(part, 0)::DECIMAL(34, 2))::DECIMAL(38, 6) AS breakdown_amount,
       total_amount - breakdown_amount AS difference
FROM totals
LEFT JOIN parts USING (territory_id, scenario, grain, yyyymm)
WHERE yyyymm IS NOT NULL
GROUP BY territory_id, scenario, grain, yyyymm, total
HAVING abs(difference) > count(key1)
