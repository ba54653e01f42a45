-- uses: document_scenarios
SELECT territory_id, months, scenario, 'total' AS grain, '' AS key1,
       (grains->'total')::DOUBLE[] AS amounts
FROM document_scenarios
WHERE json_type(grains->'total') = 'ARRAY'
UNION ALL
SELECT territory_id, months, scenario, g.key, s.key, s.value::DOUBLE[]
FROM document_scenarios, json_each(grains) g, json_each(g.value) s
WHERE g.key IN ('by_bu', 'by_segment') AND s.type = 'ARRAY'
