SELECT telemetry_ts_dt::DATE AS telemetry_date, product_type,
       avg(bt_disconnects) AS avg_disconnects,
       avg(crash_flag) AS crash_rate,
       favg(temp_c_num) AS avg_temp_c,
       count(telemetry_id) AS rows
FROM {{enrich_telemetry}}
GROUP BY ALL
