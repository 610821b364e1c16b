WITH placed AS MATERIALIZED (
    SELECT customer_id_clean AS buyer, product_id_clean AS bought, order_dt,
           order_id_clean AS matched_order_id
    FROM {{silver_orders}}
    WHERE order_id_clean IS NOT NULL
), unlinked AS MATERIALIZED (
    SELECT event_id, customer_id_clean, product_id_clean, event_ts_dt
    FROM {{silver_web_events}}
    WHERE event_type = 'purchase' AND order_id_clean IS NULL
)
SELECT *
FROM unlinked LEFT JOIN LATERAL (
    SELECT matched_order_id, abs(epoch_us(order_dt) - epoch_us(event_ts_dt)) / 1e6 AS gap_seconds
    FROM placed
    WHERE buyer = customer_id_clean AND bought = product_id_clean AND gap_seconds <= 86400
    ORDER BY gap_seconds, matched_order_id
    LIMIT 1
) ON true
