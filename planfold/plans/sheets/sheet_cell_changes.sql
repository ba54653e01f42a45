-- uses: pull_cells
SELECT territory_id, tab_name, sheet_row, cell_key, o.cell_number AS old_value,
       n.cell_number AS new_value,
       CASE
           WHEN old_value IS NULL THEN 'added'
           WHEN new_value IS NULL THEN 'removed'
           ELSE 'changed'
       END AS change_kind
FROM (FROM pull_cells WHERE age = 2) o
FULL JOIN (FROM pull_cells WHERE age = 1) n USING (territory_id, tab_name, sheet_row, cell_key)
SEMI JOIN (FROM pull_ages WHERE age = 2) USING (territory_id, tab_name)
WHERE o.cell_number IS DISTINCT FROM n.cell_number
