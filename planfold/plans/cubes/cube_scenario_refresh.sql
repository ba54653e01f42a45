-- uses: document_series, revision_series
WITH accepted AS (
    FROM revision_series
    WHERE territory_id IN (
        SELECT territory_id FROM cube_documents
        WHERE TRY_CAST(TRY_CAST(body AS JSON)->'months' AS BIGINT[])
            = range(202501, 202513) || range(202601, 202613)
    )
)
SELECT territory_id, scenario, grain, key1, amounts
FROM document_series
WHERE scenario <> 'f48' OR territory_id NOT IN (SELECT territory_id FROM accepted)
UNION ALL
FROM accepted
