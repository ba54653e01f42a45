-- uses: pull_cells
WITH titled AS (
    SELECT territory_id, tab_name, sheet_row, cell_key AS title,
           trim(title, ' ') ILIKE 'forecast %' AS announced,
           regexp_extract_all(trim(title, ' ')[if(announced, 10, 1):], '\S+') AS words,
           list_position(string_split('jan fev mar abr mai jun jul ago set out nov dez', ' '),
                         lower(words[1])) AS k,
           array_to_string([printf('Forecast %d+%d', k - 1, 13 - k)] || words[2:], ' ') AS named,
           if(tab_name = 'forecast_old', 'Forecast Old', NULL) AS fallback
    FROM pull_cells
    WHERE age = 1 AND column_no = 1 AND tab_name IN ('forecast', 'forecast_old')
)
SELECT territory_id, tab_name, sheet_row, title, if(k > 0, named, fallback) AS version_label,
       if(k > 0 AND announced, named, fallback) AS strict_label
FROM titled
