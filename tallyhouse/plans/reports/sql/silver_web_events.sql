SELECT *,
       {{value_as_id: session_id}} AS session_id_clean,
       {{value_as_id: customer_id}} AS customer_id_clean,
       {{value_as_id: order_id}} AS order_id_clean,
       {{value_as_id: product_id}} AS product_id_clean,
       {{value_as_id: campaign_id}} AS campaign_id_clean,
       {{value_as_id: sales_channel_id}} AS sales_channel_id_clean,
       {{value_as_time: event_ts}} AS event_ts_dt,
       {{value_is_bad: event_ts; event_ts_dt}} AS is_event_ts_bad,
       {{value_as_number: event_value}} AS event_value_num,
       if(customer_id_clean LIKE 'CST-%', 1, 0) AS is_customer_id_prefix_bad
FROM fact_web_events
