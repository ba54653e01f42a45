-- uses: cube_rows, pnl_off_cube_fields
WITH lines AS (
    SELECT yyyymm::VARCHAR AS period_code, sub_bu, line_no, 'cube' AS origin, amount
    FROM cube_rows
    WHERE line_class = 'PYL' AND line_no IS NOT NULL AND coalesce(basis, 'ECONOMIC') = 'ECONOMIC'
    UNION ALL
    SELECT period_code, sub_bu, line_no, 'unit_economics', amount
    FROM pnl_off_cube_fields f
    WHERE NOT EXISTS (
        FROM pnl_mapping m
        WHERE m.map_name = 'CUBE' AND m.line_class = 'PYL' AND m.line_no = f.line_no
    )
)
SELECT period_code, sub_bu, line_no, origin, sum(amount) AS amount
FROM lines
GROUP BY ALL
HAVING sum(amount) <> 0
