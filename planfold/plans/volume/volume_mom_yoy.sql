WITH actuals AS (
    SELECT territory_id, coalesce(channel, '') AS channel, yyyymm, amount
    FROM scenario_facts
    WHERE scenario = 'ACTUAL' AND yyyymm BETWEEN 202501 AND 202604 AND amount IS NOT NULL
), calendar AS (
    SELECT *, unnest(range(202501, 202513) || range(202601, 202605))::INT AS yyyymm
    FROM (SELECT DISTINCT territory_id, channel FROM actuals)
), monthly AS (
    SELECT territory_id, channel, yyyymm, coalesce(sum(amount), 0)::DECIMAL(38, 6) AS amount
    FROM calendar
    LEFT JOIN actuals USING (territory_id, channel, yyyymm)
    GROUP BY ALL
), based AS (
    SELECT *, lag(amount) OVER series AS month_ago, lag(amount, 12) OVER series AS year_ago
    FROM monthly
    WINDOW series AS (PARTITION BY territory_id, channel ORDER BY yyyymm)
)
SELECT territory_id, channel, yyyymm, amount,
       amount - month_ago AS mom_change,
       if(month_ago <= 0, 0, mom_change::DOUBLE / nullif(month_ago, 0)) AS mom_ratio,
       amount - year_ago AS yoy_change,
       if(year_ago <= 0, 0, yoy_change::DOUBLE / nullif(year_ago, 0)) AS yoy_ratio
FROM based
