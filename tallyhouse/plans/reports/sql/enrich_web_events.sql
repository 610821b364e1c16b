SELECT event.*, event_ts_dt::DATE AS event_date, product_type, channel_name
FROM {{silver_web_events}} event
LEFT JOIN dim_product ON dim_product.product_id = product_id_clean
LEFT JOIN dim_sales_channel ON dim_sales_channel.sales_channel_id = sales_channel_id_clean
