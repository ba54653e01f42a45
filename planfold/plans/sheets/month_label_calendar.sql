-- uses: sheet_cells
WITH found AS (
    SELECT territory_id, tab_name, trimmed AS label, cell_month AS yyyymm FROM sheet_cells
    UNION
    SELECT territory_id, tab_name, trim(cell_key, ' '), key_month FROM sheet_cells
)
SELECT tab_name, label, yyyymm, 'Q' || quarter(first_day) AS quarter_name,
       strftime(first_day, '%m/%y') AS short_label,
       strftime(first_day - INTERVAL 1 MONTH, '%Y%m')::INT AS previous_month,
       strftime(first_day + INTERVAL 1 MONTH, '%Y%m')::INT AS next_month,
       count(*) AS territory_count
FROM (SELECT *, make_date(yyyymm // 100, yyyymm % 100, 1) AS first_day FROM found)
WHERE yyyymm IS NOT NULL
GROUP BY ALL
