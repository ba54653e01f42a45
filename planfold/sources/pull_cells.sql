-- Every cell of each tab's last two readable pulls, read as text and as a number.
-- uses: pull_ages
WITH recent AS MATERIALIZED (
    FROM pull_ages WHERE age <= 2
), sheet_rows AS (
    SELECT territory_id, tab_name, pull_id, age, unnest(body::JSON::JSON[]) AS sheet_json
    FROM recent
), listed AS (
    SELECT * EXCLUDE (sheet_json), (sheet_json->>'row_number')::INT AS sheet_row,
           [e FOR e IN map_entries(sheet_json::MAP(VARCHAR, JSON)) IF e.key <> 'row_number']
               AS entries
    FROM sheet_rows
), cells AS (
    SELECT * EXCLUDE (entries), generate_subscripts(entries, 1) AS column_no, unnest(entries) AS e
    FROM listed
), texts AS (
    SELECT * EXCLUDE (e), e.key AS cell_key, json_type(e.value) = 'VARCHAR' AS is_text,
           coalesce(e.value->>'$', '') AS written,
           if(is_text, written, regexp_replace(written, '\.0$', '')) AS cell_text,
           trim(cell_text, ' ') AS trimmed
    FROM cells
)
SELECT * EXCLUDE (written),
       CASE
           WHEN NOT is_text OR trimmed SIMILAR TO '-?\d+([.,]\d+)?'
               THEN TRY_CAST(replace(trimmed, ',', '.') AS DOUBLE)
       END AS cell_number
FROM texts
