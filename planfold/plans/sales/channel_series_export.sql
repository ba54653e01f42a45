-- uses: channel_volume_load
WITH series AS (
    SELECT DISTINCT territory_id,
           unnest(['Plano 2025', 'Actual 2025', 'Plano 2026', 'Actual 2026']) AS series_name
    FROM channel_volume_load
), volume AS (
    SELECT territory_id, amount, yyyymm % 100 AS m,
           if(scenario = 'plan', 'Plano ', 'Actual ') || (yyyymm // 100) AS series_name
    FROM channel_volume_load
)
SELECT territory_id, series_name,
       sum(amount) FILTER (m = 1) AS m01, sum(amount) FILTER (m = 2) AS m02,
       sum(amount) FILTER (m = 3) AS m03, sum(amount) FILTER (m = 4) AS m04,
       sum(amount) FILTER (m = 5) AS m05, sum(amount) FILTER (m = 6) AS m06,
       sum(amount) FILTER (m = 7) AS m07, sum(amount) FILTER (m = 8) AS m08,
       sum(amount) FILTER (m = 9) AS m09, sum(amount) FILTER (m = 10) AS m10,
       sum(amount) FILTER (m = 11) AS m11, sum(amount) FILTER (m = 12) AS m12
FROM series
LEFT JOIN volume USING (territory_id, series_name)
GROUP BY ALL
