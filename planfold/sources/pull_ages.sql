-- Every distinct pull. The readable ones of a tab are numbered by `age`, the newest being 1.
WITH judged AS (
    SELECT DISTINCT *,
           coalesce(list_distinct(json_type(TRY_CAST(body AS JSON), '$[*]')) = ['OBJECT'], false)
               AS readable
    FROM sheet_pulls
)
SELECT *,
       CASE WHEN readable THEN row_number() OVER (
           PARTITION BY territory_id, tab_name, readable ORDER BY pulled_at DESC, pull_id DESC
       ) END AS age
FROM judged
