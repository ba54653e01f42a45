-- uses: pnl_unit_economics
WITH lines AS (
    SELECT * EXCLUDE (field_name, note, amount), sum(amount) AS amount, count(*) AS field_count
    FROM pnl_unit_economics
    GROUP BY ALL
)
SELECT *,
       dense_rank() OVER (
           PARTITION BY period_code, site_id, bu, sub_bu, product
           ORDER BY split_part(line_no, '.', 1),
                    [p::BIGINT FOR p IN string_split(line_no, '.')[2:] IF p SIMILAR TO '\d+'],
                    line_no
       )::INT AS line_order
FROM lines
