-- uses: volume_rows
WITH taken AS (
    FROM volume_rows WHERE pay_method <> '' AND scenario IN ('ACTUAL', 'FORECAST 4+8 VF')
), ranked AS (
    SELECT territory_id, pay_method,
           row_number() OVER (PARTITION BY territory_id ORDER BY sum(amount) DESC, pay_method)::INT
               AS method_rank
    FROM taken
    WHERE scenario = 'ACTUAL'
    GROUP BY territory_id, pay_method
), cells AS (
    SELECT territory_id, pay_method, yyyymm, scenario, sum(amount) AS amount,
           sum(sum(amount)) OVER (PARTITION BY territory_id, yyyymm, scenario) AS total
    FROM taken
    GROUP BY territory_id, pay_method, yyyymm, scenario
)
SELECT territory_id, pay_method, yyyymm, method_rank,
       if(scenario = 'ACTUAL', 'actual', 'forecast') AS origin, amount,
       CASE WHEN total > 0 THEN 100 * amount::DOUBLE / total END AS share_pct
FROM cells
JOIN ranked USING (territory_id, pay_method)
WHERE method_rank <= 5
QUALIFY row_number() OVER (
    PARTITION BY territory_id, pay_method, yyyymm ORDER BY scenario = 'ACTUAL' DESC
) = 1
