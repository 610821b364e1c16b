-- Fulfillment rows with their product type and channel name.
SELECT line.*, product_type, channel_name, (return_flag IS NOT DISTINCT FROM 1)::INT AS returned
FROM {{order_fulfillment}} line
LEFT JOIN dim_product ON dim_product.product_id = product_id_clean
LEFT JOIN dim_sales_channel ON dim_sales_channel.sales_channel_id = sales_channel_id_clean
