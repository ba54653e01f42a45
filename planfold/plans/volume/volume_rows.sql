-- The store's rows that carry volume, with null text as ''.
SELECT territory_id, scenario, yyyymm,
       coalesce(COLUMNS(['product', 'portfolio', 'channel', 'segment', 'pay_method']), ''),
       amount::DECIMAL(38, 6) AS amount
FROM scenario_facts
WHERE amount <> 0
