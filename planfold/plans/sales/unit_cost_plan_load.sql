-- uses: sheet_cells, month_names
SELECT territory_id, sheet_row, 202600 + month_no AS yyyymm, text_under['Canal'] AS channel,
       coalesce(text_under['P & L'], '') AS cost_line, cell_number AS amount
FROM sheet_cells
JOIN month_names ON month_name = lower(replace(cell_key, ' ', ''))
WHERE tab_name = 'unit_cost' AND channel <> ''
