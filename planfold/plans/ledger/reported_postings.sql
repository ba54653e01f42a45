-- The postings of the reported versions, with their quarter and with NaN as null.
SELECT sub_bu, product, macro_bu, yyyymm, fiscal_year,
       CASE WHEN yyyymm % 100 BETWEEN 1 AND 12 THEN 'Q' || ((yyyymm % 100 + 2) // 3) END
           AS quarter_name,
       pyl0, pyl1, pyl2, pyl3, pyl4, mng1, mng2, mng3, mng4, scenario, local_ebit,
       CASE WHEN NOT isnan(amount) THEN amount END AS amount
FROM version_ledger
WHERE currency = 'Local' AND country = 'Brasil' AND yyyymm >= 202201
    AND scenario IN ('Actual Sin Distribuir', 'Realizado', 'Plan', 'Forecast', 'Real Distribuido')
