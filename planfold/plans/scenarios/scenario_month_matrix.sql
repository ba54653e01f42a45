WITH facts AS (
    SELECT territory_id, scenario, yyyymm // 100 AS fiscal_year, yyyymm % 100 AS m,
           coalesce(nullif(nullif(trim(channel, ' '), ''), '-'), 'OUTROS') AS channel,
           coalesce(amount, 0)::DECIMAL(38, 6) AS amount
    FROM scenario_facts
)
SELECT territory_id, scenario, fiscal_year, channel,
       sum(if(m = 1, amount, 0)) AS m01, sum(if(m = 2, amount, 0)) AS m02,
       sum(if(m = 3, amount, 0)) AS m03, sum(if(m = 4, amount, 0)) AS m04,
       sum(if(m = 5, amount, 0)) AS m05, sum(if(m = 6, amount, 0)) AS m06,
       sum(if(m = 7, amount, 0)) AS m07, sum(if(m = 8, amount, 0)) AS m08,
       sum(if(m = 9, amount, 0)) AS m09, sum(if(m = 10, amount, 0)) AS m10,
       sum(if(m = 11, amount, 0)) AS m11, sum(if(m = 12, amount, 0)) AS m12,
       sum(amount) AS year_total
FROM facts
GROUP BY ALL
