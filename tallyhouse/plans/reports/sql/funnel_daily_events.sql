SELECT * EXCLUDE (purchases),
       add_to_cart / nullif(product_view, 0) AS pv_to_atc_rate,
       purchases / nullif(add_to_cart, 0) AS atc_to_purchase_rate
FROM (
    SELECT event_date, sales_channel_id_clean AS sales_channel_id, channel_name, product_type,
           count(event_id) FILTER (event_type = 'product_view') AS product_view,
           count(event_id) FILTER (event_type = 'add_to_cart') AS add_to_cart,
           count(event_id) FILTER (event_type = 'purchase') AS purchases
    FROM {{enrich_web_events}}
    WHERE COLUMNS(['event_date', 'channel_name', 'product_type', 'event_type']) IS NOT NULL
    GROUP BY ALL
)
