WITH installs AS MATERIALIZED (
    SELECT device_id_clean AS updated, update_ts_dt, firmware_version AS installed
    FROM {{silver_firmware}}
    WHERE success_flag = 1 AND firmware_version IS NOT NULL
), running AS (
    SELECT *, (
        SELECT installed FROM installs
        WHERE updated = device_id_clean AND update_ts_dt <= telemetry_ts_dt
        ORDER BY update_ts_dt DESC, installed DESC
        LIMIT 1
    ) AS firmware_version
    FROM {{enrich_telemetry}}
)
SELECT firmware_version, product_type, count(*) AS readings,
       count(DISTINCT device_id_clean) AS devices,
       avg(crash_flag) AS crash_rate, avg(bt_disconnects) AS avg_disconnects
FROM running
GROUP BY ALL
