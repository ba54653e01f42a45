-- uses: cube_rows
SELECT yyyymm, month_date, sub_bu, portfolio, pnl_slug, product, pay_method, tap_type, segment,
       buyer_segment, seller_segment, channel, processor, financing_type,
       CASE
           WHEN contains(portfolio, 'ACQ') THEN 'AQUISICAO'
           WHEN contains(portfolio, 'ENG') OR portfolio = 'NA NA'
               OR trim(coalesce(portfolio, ''), ' ') = '' THEN 'LEGADO'
           ELSE portfolio
       END AS portfolio_group,
       coalesce(line_class, 'REVISAR') AS line_class,
       coalesce(line_no, 'Z.99.99') AS line_no,
       coalesce(line_name, pnl_slug) AS line_name,
       n1, n2, n3, n4,
       if(map_name IS NULL, 'Categoria nova - nao mapeada, revisar manualmente', note) AS note,
       sum(amount)::DECIMAL(38, 6) AS amount
FROM cube_rows
GROUP BY ALL
HAVING sum(amount) <> 0
