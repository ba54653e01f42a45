-- uses: pull_cells
WITH cells AS (
    SELECT *, tab_name IN ('device_actual', 'forecast', 'forecast_old', 'headcount_2025',
                           'headcount_2026', 'pnl_sheet') AS is_titled
    FROM pull_cells
    WHERE age = 1
), header AS (
    -- A number with an exponent is spelled like 1.0E-7.
    SELECT pull_id, min(column_no) AS column_no,
           if(is_text, trimmed, upper(regexp_replace(trimmed, '^(-?\d)e', '\1.0e'))) AS name
    FROM cells
    WHERE is_titled AND sheet_row = 2 AND trimmed <> ''
    GROUP BY ALL
)
SELECT territory_id, tab_name, sheet_row, column_no::INT AS column_no,
       if(is_titled, coalesce(name, 'col_' || column_no), cell_key) AS column_name,
       if(is_text, cell_text, NULL) AS text_value, if(is_text, NULL, cell_number) AS number_value
FROM cells
LEFT JOIN header USING (pull_id, column_no)
WHERE cell_text <> '' AND (sheet_row >= 3 OR NOT is_titled)
