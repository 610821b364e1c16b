SELECT *,
       add_to_cart / nullif(product_view, 0) AS pv_to_atc_rate,
       purchase / nullif(add_to_cart, 0) AS atc_to_purchase_rate
FROM (
    SELECT event_date, sales_channel_id_clean AS sales_channel_id, channel_name, product_type,
           sum(product_view)::BIGINT AS product_view,
           sum(add_to_cart)::BIGINT AS add_to_cart,
           sum(purchase)::BIGINT AS purchase
    FROM {{funnel_session_flags}}
    GROUP BY ALL
)
