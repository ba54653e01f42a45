-- uses: field_cells
WITH dates AS (
    SELECT ue_date, count(*) AS row_count,
           count(*) FILTER (date_trunc('month', loaded_at) > ue_date) AS late_rows, sum(tpv) AS tpv
    FROM unit_economics
    GROUP BY ALL
)
SELECT d.ue_date, row_count, late_rows, count(amount) AS value_count,
       coalesce(sum(amount), 0) AS amount, coalesce(tpv, 0)::DECIMAL(38, 6) AS tpv
FROM dates d
LEFT JOIN field_cells c ON c.ue_date IS NOT DISTINCT FROM d.ue_date
GROUP BY d.ue_date, row_count, late_rows, d.tpv
