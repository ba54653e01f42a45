-- uses: cube_rows
SELECT yyyymm, sub_bu, coalesce(line_class, 'REVISAR') AS line_class,
       count(*) AS row_count, count(DISTINCT pnl_slug) AS slug_count,
       sum(coalesce(amount, 0)::DECIMAL(38, 6))
           FILTER (line_class IS NULL OR line_class IN ('PYL', 'REVISAR')) AS amount
FROM cube_rows
WHERE basis IS DISTINCT FROM 'ACCOUNTING'
GROUP BY ALL
