-- One row per amount cell of the current exports. `cell` holds its line's text by header name.
-- uses: export_headers
WITH numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM export_headers
    WHERE is_current
), data_lines AS (
    SELECT export_id, territory_id, feed, line_no,
           map(header, list_resize(string_split(line, chr(9)), len(header), '')) AS cell,
           unnest(CASE
               WHEN feed = 'plan' THEN ['TPV_PLANO']
               WHEN feed IN ('actual', 'plan_method') THEN ['SUM de TPV']
               ELSE month_headers
           END) AS column_name
    FROM numbered
    WHERE line_no > header_line AND line <> ''
), texts AS (
    SELECT *, coalesce(cell[column_name], '') AS raw_text,
           replace(trim(raw_text, ' '), '.', '') AS digits,
           trim(CASE
               WHEN feed = 'actual' THEN cell['TIM_MONTH']
               WHEN feed IN ('plan', 'plan_method') THEN cell['MES']
               ELSE replace(column_name, '.', '')
           END, ' ') AS month_text
    FROM data_lines
)
SELECT * EXCLUDE (digits, month_text),
       CASE WHEN month_text SIMILAR TO '\d{6}' THEN month_text::INT END AS yyyymm,
       CASE
           WHEN digits SIMILAR TO '-?\d{1,18}(,\d{1,6})?'
               THEN replace(digits, ',', '.')::DECIMAL(38, 6)
       END AS amount
FROM texts
