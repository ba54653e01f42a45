-- uses: field_force_rows
SELECT r.territory_id, metric_code, scenario, team, h.cell_month AS yyyymm,
       coalesce(c.cell_number, 0) AS amount
FROM field_force_rows r
JOIN sheet_cells c ON c.pull_id = r.pull_id AND c.sheet_row = r.sheet_row
JOIN sheet_cells h
    ON h.pull_id = r.pull_id AND h.sheet_row = r.header_row AND h.column_no = c.column_no
WHERE h.cell_month IS NOT NULL
