SELECT *,
       lower({{value_as_id: device_id}}) AS device_id_clean,
       {{value_as_id: product_id}} AS product_id_clean,
       {{value_as_time: activated_date}} AS activated_dt,
       {{value_is_bad: activated_date; activated_dt}} AS is_activated_date_bad
FROM dim_device
