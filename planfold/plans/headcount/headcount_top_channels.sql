-- uses: post_months
WITH monthly AS (
    SELECT territory_id, yyyymm, coalesce(channel, '') AS channel,
           sum(staffed)::BIGINT AS actual_heads, sum(planned)::BIGINT AS plan_heads
    FROM post_months
    GROUP BY ALL
)
SELECT territory_id, yyyymm,
       row_number() OVER (
           PARTITION BY territory_id, yyyymm ORDER BY actual_heads DESC, channel
       )::INT AS channel_rank,
       channel, actual_heads, plan_heads
FROM monthly
QUALIFY channel_rank <= 5
