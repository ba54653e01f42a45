-- uses: device_actual_load, device_plan_load
SELECT *, 'actual' AS side FROM device_actual_load
UNION ALL
SELECT *, 'plan' FROM device_plan_load
