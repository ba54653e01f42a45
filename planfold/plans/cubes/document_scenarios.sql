-- One row per scenario of each readable cube document, with the scenario's JSON as `grains`.
WITH readable AS MATERIALIZED (
    FROM cube_documents WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
)
SELECT territory_id, (body->'months')::VARCHAR[]::INT[] AS months, s.key AS scenario,
       s.value AS grains
FROM readable, json_each(body->'scenarios') s
