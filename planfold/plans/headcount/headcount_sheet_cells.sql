-- The month cells of the headcount tabs, each with the post and scenario of its row.
-- uses: sheet_cells
SELECT c.territory_id, h.cell_month AS yyyymm, coalesce(c.cell_number, 0) AS heads,
       upper(c.row_texts[1]) IN ('PLANO', 'PLAN', 'META') AS is_plan,
       coalesce(c.row_texts[list_position(h.row_texts, 'CANAL 1')], '') AS channel,
       coalesce(c.row_texts[list_position(h.row_texts, 'Sub-bu')], '') AS sub_bu,
       coalesce(c.row_texts[list_position(h.row_texts, 'Cargo')], '') AS job_title,
       coalesce(c.row_texts[list_position(h.row_texts, 'Position type')], '') AS job_role,
       coalesce(c.row_texts[list_position(h.row_texts, 'RV')], '') AS variable_pay
FROM sheet_cells c
JOIN sheet_cells h USING (pull_id, column_no)
WHERE c.tab_name IN ('headcount_2025', 'headcount_2026') AND h.is_first_row
    AND h.cell_month IS NOT NULL AND lower(c.row_texts[1]) <> lower(h.row_texts[1])
    AND (channel <> '' OR job_title <> '')
