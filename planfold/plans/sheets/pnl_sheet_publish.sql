-- uses: sheet_cells
WITH header AS (
    SELECT pull_id, trimmed AS name, min(column_no) AS column_no
    FROM sheet_cells
    WHERE tab_name = 'pnl_sheet' AND sheet_row = 2
    GROUP BY ALL
)
SELECT territory_id, sheet_row,
       max(if(name = 'BU', cell_text, '')) AS bu,
       max(cell_month) FILTER (name = 'MES') AS yyyymm,
       max(if(name = 'Cenario', cell_text, '')) AS scenario,
       max(if(name = 'MNG_1', cell_text, '')) AS mng1,
       max(cell_number) FILTER (name = 'Value') AS amount
FROM sheet_cells
JOIN header USING (pull_id, column_no)
WHERE sheet_row > 2
GROUP BY ALL
