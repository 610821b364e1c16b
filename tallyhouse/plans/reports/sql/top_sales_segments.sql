FROM {{sales_mix}} ORDER BY round(revenue, 6) DESC, sales_channel_id, product_type LIMIT 10
