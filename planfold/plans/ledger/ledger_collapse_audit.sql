-- uses: reported_postings, ledger_version_extract, ledger_monthly_publish
WITH stages AS (
    SELECT scenario, yyyymm, stage,
           if(isfinite(amount), amount, 0)::DECIMAL(34, 2)::DECIMAL(38, 6) AS cents
    FROM (
        SELECT scenario, yyyymm, amount, 'posted' AS stage FROM reported_postings
        UNION ALL SELECT scenario, yyyymm, amount, 'extract' FROM ledger_version_extract
        UNION ALL SELECT scenario, yyyymm, amount, 'feed' FROM ledger_monthly_publish
    )
)
SELECT scenario, yyyymm,
       count(*) FILTER (stage = 'posted') AS posted_rows,
       sum(cents) FILTER (stage = 'posted') AS posted_amount,
       count(*) FILTER (stage = 'extract') AS extract_rows,
       sum(cents) FILTER (stage = 'extract') AS extract_amount,
       count(*) FILTER (stage = 'feed') AS feed_rows,
       sum(cents) FILTER (stage = 'feed') AS feed_amount
FROM stages
GROUP BY ALL
