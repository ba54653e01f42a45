-- uses: export_cells, dictionary
WITH cells AS (
    SELECT territory_id, yyyymm, amount,
           trim(cell['VERSION_DESC'], ' ') AS title,
           trim(coalesce(cell['BU'], ''), ' ') AS raw_bu,
           trim(coalesce(cell['SEGMENT_DESC'], ''), ' ') AS segment,
           trim(coalesce(cell['PRODUCT_DESC'], ''), ' ') AS raw_product,
           trim(coalesce(cell['PAYMENT_METHOD_DESC'], ''), ' ') AS raw_method,
           trim(coalesce(cell['CHANNEL_DESC'], ''), ' ') AS raw_channel,
           trim(coalesce(cell['BALANCE_SHEET_PORTFOLIO_DESC'], ''), ' ') AS book,
           trim(coalesce(cell['PORTFOLIO_DESC'], ''), ' ') AS raw_portfolio
    FROM export_cells
    WHERE feed = 'versions' AND amount <> 0
), versions(title, scenario, first_month) AS (
    VALUES ('FORECAST 3+9', 'f39', 202604), ('FORECAST 4+8', 'f48', 202605),
           ('PLANO V5', 'plano2026', 202601)
)
SELECT territory_id, scenario, yyyymm,
       coalesce(canonical['versions/bu/' || raw_bu], raw_bu) AS bu,
       segment,
       coalesce(canonical['versions/product/' || raw_product], 'OTHERS') AS product,
       coalesce(canonical['versions/pay_method/' || raw_method], '') AS pay_method,
       coalesce(canonical['versions/channel/' || raw_channel], '') AS channel,
       CASE
           WHEN book = 'TTP' THEN 'TTP'
           WHEN book ILIKE '%HUNT%' THEN 'AQUISICAO'
           WHEN book LIKE 'BS%' THEN 'ENGAJAMENTO'
           WHEN raw_portfolio IN ('', '-') THEN ''
           WHEN raw_portfolio = 'AQUISICAO' THEN 'AQUISICAO'
           ELSE 'ENGAJAMENTO'
       END AS portfolio,
       sum(amount) AS amount
FROM cells JOIN versions USING (title), dictionary
WHERE yyyymm BETWEEN first_month AND 202612
GROUP BY ALL
