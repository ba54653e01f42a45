-- uses: forecast_rows
SELECT territory_id, if(scenario = 'FORECAST 3+9', 'FORECAST 4+8', scenario) AS scenario, yyyymm,
       coalesce(COLUMNS(* EXCLUDE (territory_id, scenario, yyyymm, amount)), ''),
       round_even(coalesce(amount, 0), 2)::DECIMAL(38, 6) AS amount
FROM (
    FROM scenario_facts WHERE scenario <> 'FORECAST 4+8 VF'
    UNION ALL
    FROM forecast_rows WHERE scenario = 'FORECAST 4+8 VF'
)
