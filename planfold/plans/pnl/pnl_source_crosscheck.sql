-- uses: pnl_unit_economics, cube_rows
WITH sides AS (
    SELECT period_code, sub_bu, line_no, amount AS from_operations, NULL AS from_cube
    FROM pnl_unit_economics
    WHERE line_class = 'PYL'
    UNION ALL
    SELECT yyyymm::VARCHAR, sub_bu, line_no, NULL, amount
    FROM cube_rows
    WHERE line_class = 'PYL' AND coalesce(basis, 'ECONOMIC') = 'ECONOMIC' AND amount IS NOT NULL
)
SELECT period_code, sub_bu, line_no,
       sum(from_operations) AS ue_amount,
       sum(from_cube)::DECIMAL(38, 6) AS cube_amount,
       sum(coalesce(from_operations, -from_cube)) AS difference
FROM sides
WHERE line_no IN (
    SELECT line_no FROM pnl_mapping WHERE map_name = 'UE' AND line_class = 'PYL'
    INTERSECT
    SELECT line_no FROM pnl_mapping WHERE map_name = 'CUBE' AND line_class = 'PYL'
)
GROUP BY ALL
