SELECT * EXCLUDE (counted),
       counted - page_view - search - product_view - add_to_cart - remove_from_cart
           - checkout_start - purchase AS other_types
FROM (
    SELECT event_ts_dt::DATE AS event_date, sales_channel_id_clean AS sales_channel_id,
           count(event_id) AS counted,
           count(event_id) FILTER (event_type = 'page_view') AS page_view,
           count(event_id) FILTER (event_type = 'search') AS search,
           count(event_id) FILTER (event_type = 'product_view') AS product_view,
           count(event_id) FILTER (event_type = 'add_to_cart') AS add_to_cart,
           count(event_id) FILTER (event_type = 'remove_from_cart') AS remove_from_cart,
           count(event_id) FILTER (event_type = 'checkout_start') AS checkout_start,
           count(event_id) FILTER (event_type = 'purchase') AS purchase
    FROM {{silver_web_events}}
    WHERE COLUMNS(['event_ts_dt', 'sales_channel_id_clean', 'event_type']) IS NOT NULL
    GROUP BY ALL
)
