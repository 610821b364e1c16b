SELECT *,
       {{value_ratio: add_to_cart; product_view; 4}} AS pv_to_atc_rate,
       {{value_ratio: purchase; add_to_cart; 4}} AS atc_to_purchase_rate
FROM (
    SELECT if(grouping(channel_name) = 0, 'channel', 'product_type') AS dimension,
           coalesce(channel_name, product_type) AS segment,
           sum(product_view)::BIGINT AS product_view,
           sum(add_to_cart)::BIGINT AS add_to_cart,
           sum(purchase)::BIGINT AS purchase
    FROM {{funnel_daily_strict}}
    GROUP BY GROUPING SETS (channel_name, product_type)
)
