SELECT *,
       has_view AS product_view,
       least(has_view, has_cart) AS add_to_cart,
       least(has_view, has_cart, has_purchase) AS purchase
FROM (
    SELECT event_date, sales_channel_id_clean, session_id_clean, product_id_clean,
           channel_name, product_type,
           (count(*) FILTER (event_type = 'product_view') > 0)::INT AS has_view,
           (count(*) FILTER (event_type = 'add_to_cart') > 0)::INT AS has_cart,
           (count(*) FILTER (event_type = 'purchase') > 0)::INT AS has_purchase
    FROM {{enrich_web_events}}
    GROUP BY ALL
)
