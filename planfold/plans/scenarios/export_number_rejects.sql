-- uses: export_cells
SELECT export_id, line_no, column_name, territory_id, feed, raw_text,
       if(amount IS NULL, 'not_a_number', 'suspect_dot') AS reason
FROM export_cells
WHERE trim(raw_text, ' ') NOT IN ('', '-')
    AND (
        amount IS NULL
        OR len([run FOR run IN regexp_extract_all(raw_text, '\.\d*') IF length(run) <> 4]) > 0
    )
