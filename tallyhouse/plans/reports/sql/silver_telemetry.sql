SELECT *,
       lower({{value_as_id: device_id}}) AS device_id_clean,
       {{value_as_time: telemetry_ts}} AS telemetry_ts_dt,
       {{value_as_number: replace(temp_c, 'C', '')}} AS temp_c_num
FROM fact_device_telemetry
