SELECT sales_channel_id_clean AS sales_channel_id, channel_name, product_type,
       count(DISTINCT order_id_clean) AS orders,
       fsum(revenue) AS revenue,
       {{value_ratio: sum(returned); count(*); 4}} AS return_rate,
       {{value_ratio: sum(is_late); count(*); 4}} AS late_rate
FROM {{labelled_order_lines}}
GROUP BY ALL
