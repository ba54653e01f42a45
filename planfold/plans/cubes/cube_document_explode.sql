-- uses: document_series
SELECT territory_id, scenario, grain, key1, yyyymm,
       if(scenario = 'actual' AND yyyymm = 202605, 0, coalesce(element, 0))
           ::DECIMAL(34, 2)::DECIMAL(38, 6) AS amount
FROM (SELECT *, unnest(months) AS yyyymm, unnest(amounts) AS element FROM document_series)
WHERE yyyymm IS NOT NULL
