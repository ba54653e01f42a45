-- uses: pnl_unit_economics
SELECT requested_line, period_code, site_id, sub_bu, sum(amount) AS amount
FROM pnl_unit_economics
JOIN (VALUES ('B.6'), ('C.9'), ('D.16.3')) requests(requested_line)
    ON line_no = requested_line OR starts_with(line_no, requested_line || '.')
WHERE line_class = 'PYL'
GROUP BY ALL
HAVING sum(amount) <> 0
