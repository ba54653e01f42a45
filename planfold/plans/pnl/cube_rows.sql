-- The cube's rows from 2024 on, each with its category's mapping row if there is one.
SELECT c.*, m.map_name, m.line_class, m.line_no, m.line_name, m.n1, m.n2, m.n3, m.n4, m.basis,
       m.note
FROM pnl_cube c
LEFT JOIN pnl_mapping m ON m.map_name = 'CUBE' AND m.field_name = c.pnl_slug
WHERE c.yyyymm >= 202401
