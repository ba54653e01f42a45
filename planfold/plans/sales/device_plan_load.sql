-- uses: sheet_cells
SELECT territory_id, upper(text_under['CANAL_DEVICE']) AS channel,
       upper(text_under['DEVICE']) AS model, key_month AS yyyymm,
       coalesce(sum(cell_number), 0) AS units
FROM sheet_cells
WHERE tab_name = 'device_plan' AND key_month IS NOT NULL AND channel <> '' AND model <> ''
GROUP BY ALL
