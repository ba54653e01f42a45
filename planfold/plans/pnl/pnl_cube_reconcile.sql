-- uses: cube_rows
WITH by_basis AS (
    SELECT * REPLACE (coalesce(amount, 0) AS amount), unnest(['ACCOUNTING', 'ECONOMIC']) AS reported
    FROM cube_rows
), by_margin AS (
    SELECT *, unnest(['A', 'B', 'C', 'D', 'E', 'F']) AS margin FROM by_basis
), counted AS (
    SELECT *, coalesce(basis, reported) = reported AND starts_with(n1, margin) AS counts
    FROM by_margin
), margins AS (
    SELECT yyyymm, sub_bu, reported AS basis, margin,
           sum(if(counts AND line_class = 'PYL', amount, 0))::DECIMAL(38, 6) AS lines_amount,
           sum(if(counts AND line_class = 'CONTROL_UE', amount, 0))::DECIMAL(38, 6)
               AS control_amount
    FROM counted
    GROUP BY ALL
)
SELECT yyyymm, sub_bu, basis, margin, lines_amount,
       sum(lines_amount) OVER (PARTITION BY yyyymm, sub_bu, basis ORDER BY margin) AS cumulative,
       control_amount, control_amount - cumulative AS difference
FROM margins
