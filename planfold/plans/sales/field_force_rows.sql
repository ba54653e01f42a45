-- The rows of the field-force sheets that count, each with the row of its header.
-- uses: sheet_cells
WITH sheet_rows AS (
    SELECT territory_id, pull_id, sheet_row, row_texts[1] AS label, row_texts[3] AS name,
           if(row_texts[2] ILIKE '%realizado%', 'R', 'P') AS scenario,
           max(sheet_row) FILTER (row_texts[3] IN ('CANAL_AJUSTADO', 'CANAL', 'MNG_4'))
               OVER (PARTITION BY pull_id ORDER BY sheet_row) AS header_row
    FROM sheet_cells
    WHERE tab_name = 'field_force' AND column_no = 1
), classified AS (
    SELECT *,
           CASE
               WHEN regexp_matches(name, '(?i)PROPRIA|PROPIA|FDVP|^Fuerza de Ventas$') THEN 'FDVP'
               WHEN regexp_matches(name, '(?i)TERCEIRA|TERCEROS|FDVT') THEN 'FDVT'
           END AS team,
           CASE
               WHEN label = 'New Sellers' THEN 'NS'
               WHEN label = 'TPV M0' THEN 'TPV'
               WHEN label IN ('TPV MÉDIO', 'TPV MEDIO') THEN 'TMED'
               WHEN label = 'HCs' AND team = 'FDVP' THEN 'HC'
               WHEN label = 'Investimento' AND name ILIKE 'Fuerza de Ventas' THEN 'INV_V'
               WHEN label = 'Investimento' THEN if(team = 'FDVP', 'INV_PP', 'INV_TP')
           END AS metric_code
    FROM sheet_rows
    WHERE sheet_row > header_row
)
FROM classified
WHERE team IS NOT NULL AND metric_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pull_id, metric_code, scenario, team ORDER BY sheet_row) = 1
