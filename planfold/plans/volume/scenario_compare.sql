-- uses: volume_rows
WITH sides AS (
    SELECT territory_id, pay_method,
           if(product = 'QR', 'QR', if(product IN ('POS', 'TTP'), 'POS', 'OP')) AS bu,
           if(scenario = 'ACTUAL', amount, 0) AS a, if(scenario = 'PLANO', amount, 0) AS b,
           unnest(['TPV', 'QR', 'POS', 'OP', 'CREDIT_CARD', 'DEBIT_CARD', 'ACCOUNT_MONEY', 'TICKET',
                   'BANK_TRANSFER']) AS code
    FROM volume_rows
    WHERE segment IN ('SMB', 'LONGTAIL') AND yyyymm >= 202601
        AND (scenario = 'ACTUAL' OR scenario = 'PLANO' AND yyyymm <= 202612)
), items AS (
    SELECT territory_id,
           CASE
               WHEN code = 'TPV' THEN 'total'
               WHEN code IN ('QR', 'POS', 'OP') THEN 'bu'
               ELSE 'method'
           END AS section,
           if(code = 'BANK_TRANSFER', 'PIX', code) AS item,
           code = CASE section WHEN 'total' THEN 'TPV' WHEN 'bu' THEN bu ELSE pay_method END
               AS counts,
           pay_method, a, b
    FROM sides
), sums AS (
    SELECT territory_id, section, item,
           sum(if(counts, a, 0)) AS amount_a, sum(if(counts, b, 0)) AS amount_b,
           sum(a) FILTER (section = 'method' AND pay_method <> '') AS whole_a,
           sum(b) FILTER (section = 'method' AND pay_method <> '') AS whole_b
    FROM items
    GROUP BY ALL
)
SELECT territory_id, section, item, amount_a, amount_b,
       100 * (amount_a - amount_b)::DOUBLE / nullif(amount_b, 0) AS delta_pct,
       CASE WHEN whole_a > 0 THEN 100 * amount_a::DOUBLE / whole_a END AS share_a,
       CASE WHEN whole_b > 0 THEN 100 * amount_b::DOUBLE / whole_b END AS share_b,
       CASE
           WHEN amount_a >= 1e12 THEN printf('%.1fT', round(amount_a, -11) / 1e12)
           WHEN amount_a >= 1e9 THEN printf('%.1fB', round(amount_a, -8) / 1e9)
           WHEN amount_a >= 1e6 THEN printf('%.1fM', round(amount_a, -5) / 1e6)
           WHEN amount_a >= 1e3 THEN printf('%.0fK', round(amount_a, -3) / 1e3)
           ELSE floor(amount_a + 0.5)::BIGINT::VARCHAR
       END AS label_a
FROM sums
