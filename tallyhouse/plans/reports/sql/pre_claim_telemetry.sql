WITH claims AS MATERIALIZED (SELECT *, row_number() OVER () AS claim FROM {{silver_warranty}})
SELECT claim_id, claims.device_id_clean, claim_dt, warranty_approved,
       count(telemetry_ts_dt) AS readings,
       count(*) FILTER (crash_flag = 1) AS crashes,
       avg(bt_disconnects) AS avg_disconnects,
       max(temp_c_num) AS max_temp_c
FROM claims LEFT JOIN {{silver_telemetry}} reading
    ON reading.device_id_clean = claims.device_id_clean
   AND telemetry_ts_dt >= claim_dt - INTERVAL 30 DAY AND telemetry_ts_dt < claim_dt
GROUP BY claim, claim_id, claims.device_id_clean, claim_dt, warranty_approved
