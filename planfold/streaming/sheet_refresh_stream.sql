-- uses: pull_ages
SELECT territory_id, tab_name, max(pull_id) FILTER (age = 1) AS pull_id,
       max(if(age = 1, json_array_length(TRY_CAST(body AS JSON)), 0))::BIGINT AS row_count,
       count(*) AS pulls_seen, count(*) FILTER (NOT readable) AS pulls_rejected
FROM pull_ages
GROUP BY ALL
