WITH journeys AS (
    SELECT sales_channel_id_clean,
           min(event_ts_dt) FILTER (event_type = 'product_view') AS viewed_at,
           list(event_ts_dt) FILTER (event_type = 'add_to_cart') AS carts,
           list(event_ts_dt) FILTER (event_type = 'purchase') AS purchases
    FROM {{silver_web_events}}
    WHERE COLUMNS(['event_ts_dt', 'session_id_clean', 'product_id_clean']) IS NOT NULL
    GROUP BY sales_channel_id_clean, session_id_clean, product_id_clean
), carted AS (
    SELECT *, list_min(list_filter(carts, lambda t: t >= viewed_at)) AS carted_at FROM journeys
), bought AS (
    SELECT *, list_min(list_filter(purchases, lambda t: t >= carted_at)) AS bought_at FROM carted
)
SELECT sales_channel_id_clean AS sales_channel_id,
       count(viewed_at) AS viewed, count(carted_at) AS carted, count(bought_at) AS purchased,
       median((epoch_us(carted_at) - epoch_us(viewed_at)) / 1e6) AS median_seconds_to_cart,
       median((epoch_us(bought_at) - epoch_us(carted_at)) / 1e6) AS median_seconds_to_purchase
FROM bought
WHERE viewed_at IS NOT NULL
GROUP BY ALL
