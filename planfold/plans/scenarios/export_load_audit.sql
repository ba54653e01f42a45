-- uses: export_headers
WITH files AS (
    SELECT *, [line FOR line IN lines[header_line + 1:] IF line <> ''] AS filled,
           [replace(name, '.', '')::INT FOR name IN month_headers] AS months
    FROM export_headers
)
SELECT export_id, territory_id, feed, is_current, len(months)::INT AS month_columns,
       list_min(months) AS first_month, list_max(months) AS last_month, len(filled) AS data_lines,
       len([line FOR line IN filled IF len(string_split(line, chr(9))) < len(header)])
           AS short_lines,
       len(filled) - len(list_distinct(filled)) AS repeated_lines
FROM files
