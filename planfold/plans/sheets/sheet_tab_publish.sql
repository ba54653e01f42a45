-- uses: pull_cells
SELECT territory_id, tab_name, sheet_row, cell_key, pull_id,
       if(is_text, cell_text, NULL) AS text_value, if(is_text, NULL, cell_number) AS number_value
FROM pull_cells
WHERE age = 1 AND cell_text <> ''
