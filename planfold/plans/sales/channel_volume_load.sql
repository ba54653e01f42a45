-- uses: sheet_cells
WITH cells AS (
    SELECT *,
           max(sheet_row) FILTER (row_texts[1] = 'SUM de TPV') OVER above AS section_row,
           max(sheet_row) FILTER (row_texts[1] = 'CANAL') OVER above AS header_row
    FROM sheet_cells
    WHERE tab_name = 'channel_volume'
    WINDOW above AS (PARTITION BY pull_id ORDER BY sheet_row)
)
SELECT c.territory_id, if(s.trimmed = 'ANOMES', 'plan', 'actual') AS scenario,
       upper(c.row_texts[1]) AS channel, c.row_texts[2] AS lifecycle, h.cell_month AS yyyymm,
       last(c.cell_number ORDER BY c.sheet_row, c.column_no) AS amount
FROM cells c
JOIN cells s ON s.pull_id = c.pull_id AND s.sheet_row = c.section_row AND s.column_no = 3
JOIN cells h ON h.pull_id = c.pull_id AND h.sheet_row = c.header_row AND h.column_no = c.column_no
WHERE s.trimmed IN ('ANOMES', 'TIM_MONTH') AND h.cell_month IS NOT NULL
    AND c.section_row < c.header_row AND c.header_row < c.sheet_row
    AND channel <> '' AND lifecycle IN ('M0', 'M1', 'TRIANGLE')
GROUP BY ALL
