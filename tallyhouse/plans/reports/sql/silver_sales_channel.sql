SELECT *,
       {{value_as_id: sales_channel_id}} AS sales_channel_id_clean,
       {{value_as_time: launch_date}} AS launch_dt,
       {{value_is_bad: launch_date; launch_dt}} AS is_launch_date_bad
FROM dim_sales_channel
