-- The rows of the forecast, plan and actual exports, spelled as delivered.
-- uses: export_cells
WITH named AS (
    SELECT export_id, territory_id,
           CASE feed WHEN 'forecast' THEN 'FORECAST 4+8' WHEN 'plan' THEN 'PLANO' ELSE 'ACTUAL' END
               AS scenario,
           yyyymm,
           cell[if(feed = 'forecast', 'Produto', 'PRODUTO')] AS product,
           cell['CARTEIRA'] AS portfolio,
           cell[if(feed = 'actual', 'CANAL_AJUSTADO', 'CANAL')] AS channel,
           cell[if(feed = 'actual', 'SUB_CANAL_AJUSTADO', 'SUB_CANAL')] AS sub_channel,
           cell[if(feed = 'actual', 'CUST_SEGMENT_CROSS', 'SEGMENTO')] AS segment,
           cell[if(feed = 'actual', 'CICLO_VIDA_M0_TRIANGULO', 'CICLO_VIDA')] AS lifecycle,
           if(feed = 'forecast', cell['TIPO'], '') AS kind,
           if(feed = 'actual', '', cell['BU']) AS bu,
           cell[if(feed = 'actual', 'METODO_PAGAMENTO', 'MOP')] AS pay_method,
           if(feed = 'forecast', cell['MONEY_RELEASE_SCHEMA'], '') AS release_schema,
           if(feed = 'forecast', cell['TYPE_FIN'], '') AS financing_type,
           if(feed = 'forecast', cell['PARCELAS'], '') AS instalments,
           amount
    FROM export_cells
    WHERE feed IN ('forecast', 'plan', 'actual') AND yyyymm >= 202601
)
SELECT export_id, territory_id, scenario, yyyymm,
       coalesce(COLUMNS(* EXCLUDE (export_id, territory_id, scenario, yyyymm, amount)), ''),
       coalesce(amount, 0) AS amount
FROM named
