-- The cells of the current pulls, with the months that they and their keys name, and with the
-- trimmed texts of their whole row by position and by key.
-- uses: pull_cells, month_labels
WITH current_cells AS (
    FROM pull_cells WHERE age = 1
), sheet_rows AS (
    SELECT pull_id, sheet_row, list(trimmed ORDER BY column_no) AS row_texts,
           map_from_entries(list((cell_key, trimmed))) AS text_under,
           sheet_row = min(sheet_row) OVER (PARTITION BY pull_id) AS is_first_row
    FROM current_cells
    GROUP BY pull_id, sheet_row
)
SELECT c.*, row_texts, text_under, is_first_row, k.yyyymm AS key_month,
       CASE WHEN is_text OR cell_number % 1 = 0 THEN m.yyyymm END AS cell_month
FROM current_cells c
JOIN sheet_rows USING (pull_id, sheet_row)
LEFT JOIN month_labels k ON k.spelling = lower(trim(cell_key, ' '))
LEFT JOIN month_labels m ON m.spelling = lower(trimmed)
