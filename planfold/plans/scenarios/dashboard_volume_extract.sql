SELECT territory_id, scenario, yyyymm,
       coalesce(COLUMNS(['product', 'portfolio', 'channel', 'segment']), ''),
       nullif(pay_method, '') AS pay_method, round_even(f.amount, 2)::DECIMAL(38, 6) AS amount
FROM scenario_facts f
WHERE f.amount <> 0
