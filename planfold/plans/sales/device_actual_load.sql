-- uses: sheet_cells
SELECT c.territory_id, upper(c.row_texts[1]) AS channel, upper(c.row_texts[2]) AS model,
       h.cell_month AS yyyymm, sum(c.cell_number) AS units
FROM sheet_cells c
JOIN sheet_cells h USING (pull_id, column_no)
WHERE c.tab_name = 'device_actual' AND h.is_first_row AND h.cell_month IS NOT NULL
    AND NOT c.is_first_row AND channel <> '' AND model <> '' AND c.cell_number IS NOT NULL
GROUP BY ALL
