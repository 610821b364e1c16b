SELECT date, product_type, crash_rate, avg_disconnects, avg_temp_c, telemetry_rows
FROM {{product_quality}}
ORDER BY crash_rate DESC, avg_disconnects DESC, date, product_type
LIMIT 20
