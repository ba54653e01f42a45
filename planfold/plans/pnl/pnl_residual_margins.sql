WITH operations AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, site_id, product, volume_segment,
           CAST(COLUMNS('_amt$') AS DECIMAL(38, 6))
    FROM unit_economics
    WHERE ue_date BETWEEN DATE '2024-01-01' AND DATE '2026-09-14'
), named AS (
    SELECT row_no, amount,
           CASE
               WHEN metric IN ('sales_tax_amt', 'sales_tax_adj_amt', 'sales_force_amt')
                   AND volume_segment = 'Device Sale' THEN metric || '_device'
               WHEN metric = 'term_cost_amt' AND site_id = 'S01' AND product = 'DEBIT CARD'
                   THEN metric || '_blocked'
               ELSE metric
           END AS field_name
    FROM operations UNPIVOT (amount FOR metric IN (COLUMNS('_amt$')))
    WHERE amount <> 0
), cells AS MATERIALIZED (
    SELECT named.*, coalesce(line_class, 'RESIDUAL') AS line_class, line_no, n1
    FROM named LEFT JOIN (FROM pnl_mapping WHERE map_name = 'UE') USING (field_name)
), residuals AS (
    SELECT row_no, field_name, amount, count(*) OVER (PARTITION BY row_no) = 1 AS is_evidence
    FROM cells
    WHERE line_class = 'RESIDUAL'
), differences AS (
    SELECT row_no, margin,
           sum(if(line_class = 'CONTROL_UE' AND line_no = margin || '.', amount, 0))
           - sum(if(line_class = 'PYL' AND n1 SIMILAR TO '(?s)[A-FH].*' AND n1[1] <= margin,
                    amount, 0)) AS difference
    FROM (SELECT *, unnest(['A', 'B', 'C', 'D', 'E', 'F', 'H']) AS margin FROM cells)
    GROUP BY ALL
), votes AS (
    SELECT row_no, field_name, choice
    FROM (SELECT *, unnest(['A', 'B', 'C', 'D', 'E', 'F', 'H', 'none']) AS choice FROM residuals)
    JOIN differences USING (row_no)
    WHERE is_evidence
    GROUP BY ALL
    HAVING bool_and(difference = if(margin >= choice, amount, 0))
), winners AS (
    SELECT field_name, choice AS margin, count(*) AS votes
    FROM votes
    GROUP BY field_name, choice
    QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, choice) = 1
)
SELECT field_name, count(*) AS value_rows, sum(amount) AS amount,
       count(*) FILTER (is_evidence) AS evidence_rows, margin, coalesce(votes, 0) AS margin_votes
FROM residuals
LEFT JOIN winners USING (field_name)
GROUP BY ALL
