-- uses: field_cells
SELECT period_code, site_id, bu, sub_bu, product, c.field_name,
       coalesce(m.line_class, 'RESIDUAL') AS line_class,
       coalesce(m.line_no, 'Z.99.99') AS line_no,
       coalesce(m.line_name, 'A categorizar - ' || c.field_name) AS line_name,
       coalesce(m.line_level, 'NO_MAPEADO') AS line_level,
       coalesce(m.n1, 'Z. A Categorizar') AS n1,
       coalesce(m.n2, 'Z.99 Campos sem mapeamento') AS n2,
       m.n3,
       if(m.map_name IS NULL, c.field_name, m.n4) AS n4,
       if(m.map_name IS NULL, 'Campo fora do mapping - classificar manualmente', m.note) AS note,
       sum(c.amount) AS amount
FROM field_cells c
LEFT JOIN pnl_mapping m ON m.map_name = 'UE' AND m.field_name = c.field_name
WHERE in_range
GROUP BY ALL
HAVING sum(c.amount) <> 0
