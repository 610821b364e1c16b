SELECT *,
       lower({{value_as_id: device_id}}) AS device_id_clean,
       {{value_as_time: update_ts}} AS update_ts_dt
FROM fact_firmware_updates
