WITH cells AS (
    SELECT period_code, site_id, bu, sub_bu, product, field_name, amount
    FROM unit_economics UNPIVOT (amount FOR field_name IN (
        dealer_commission_amt, trade_fair_amt, call_centre_amt, affiliate_site_amt, kiosk_rent_amt,
        referral_reward_amt, licence_levy_amt, depot_overhead_amt, own_crew_amt, sales_force_amt
    ))
    WHERE ue_date BETWEEN DATE '2024-01-01' AND DATE '2026-09-14'
)
SELECT period_code, site_id, bu, sub_bu, product, c.field_name,
       coalesce(m.line_no, 'Z.99.99') AS line_no,
       coalesce(m.line_name, 'A categorizar - ' || c.field_name) AS line_name,
       coalesce(m.line_level, 'NO_MAPEADO') AS line_level,
       n1, n2, n3, n4,
       sum(c.amount)::DECIMAL(38, 6) AS amount
FROM cells c
LEFT JOIN pnl_mapping m ON m.map_name = 'OFF_CUBE' AND m.field_name = c.field_name
GROUP BY ALL
HAVING sum(c.amount) <> 0
