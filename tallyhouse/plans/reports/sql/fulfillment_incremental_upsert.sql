SELECT line.*, greatest(load_date, reported) AS last_load_date
FROM {{order_fulfillment}} line
LEFT JOIN (SELECT order_id_clean, max(load_date) AS reported FROM {{silver_shipments}} GROUP BY ALL)
    USING (order_id_clean)
