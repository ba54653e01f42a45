-- uses: sheet_cells
WITH cells AS (
    SELECT *, nullif(text_under['col_1'], '') AS name,
           list_position(row_texts, 'Days Cover') + 1 AS model_column
    FROM sheet_cells
    WHERE tab_name = 'stock' AND key_month IS NOT NULL AND cell_number IS NOT NULL
)
SELECT territory_id, sheet_row, key_month AS yyyymm, coalesce(name, 'Days Cover') AS figure,
       if(name IS NULL, upper(row_texts[model_column]), 'ALL') AS model, cell_number AS amount
FROM cells
WHERE name IS NOT NULL OR column_no > model_column
