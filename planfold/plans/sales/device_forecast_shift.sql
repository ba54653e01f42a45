-- uses: sheet_cells, forecast_tab_publish
WITH cells AS (
    SELECT c.territory_id, upper(c.row_texts[1]) AS channel, upper(c.row_texts[2]) AS model,
           h.cell_month AS yyyymm, c.cell_number AS units, c.tab_name = 'forecast' AS is_new
    FROM sheet_cells c
    JOIN sheet_cells h USING (pull_id, column_no)
    WHERE c.tab_name IN ('forecast', 'forecast_old') AND h.is_first_row AND NOT c.is_first_row
), labels AS (
    SELECT territory_id,
           max(version_label) FILTER (tab_name = 'forecast_old') AS old_version,
           max(version_label) FILTER (tab_name = 'forecast') AS new_version
    FROM forecast_tab_publish
    GROUP BY ALL
)
SELECT territory_id, channel, model, yyyymm,
       old_version, sum(units) FILTER (NOT is_new) AS old_units,
       new_version, sum(units) FILTER (is_new) AS new_units,
       new_units - old_units AS shift
FROM cells
JOIN labels USING (territory_id)
WHERE channel <> '' AND model <> '' AND yyyymm IS NOT NULL AND units IS NOT NULL
GROUP BY territory_id, channel, model, yyyymm, old_version, new_version
