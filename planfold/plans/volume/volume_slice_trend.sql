-- uses: volume_rows
SELECT territory_id, scenario, yyyymm, count(*) AS row_count, sum(amount) AS amount
FROM volume_rows
WHERE scenario IN ('ACTUAL', 'FORECAST 4+8 VF', 'FORECAST 3+9 FINAL', 'PLANO')
    AND yyyymm BETWEEN 202601 AND 202612
    AND (segment IN ('SMB', 'LONGTAIL')
         OR NOT EXISTS (FROM volume_rows WHERE segment NOT IN ('SMB', 'LONGTAIL', '')))
    AND portfolio = 'ENGAGEMENT'
    AND pay_method IN ('CREDIT_CARD', 'DEBIT_CARD', 'BANK_TRANSFER', '')
GROUP BY ALL
