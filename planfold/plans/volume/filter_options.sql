-- uses: volume_rows
SELECT territory_id, dim_name, option_value,
       row_number() OVER (PARTITION BY territory_id, dim_name ORDER BY option_value)::INT
           AS option_no,
       count(*) AS row_count,
       dim_name <> 'segment' OR option_value IN ('SMB', 'LONGTAIL') AS preselected
FROM volume_rows UNPIVOT (
    option_value FOR dim_name IN (product, portfolio, channel, segment, pay_method)
)
WHERE option_value <> ''
GROUP BY territory_id, dim_name, option_value
