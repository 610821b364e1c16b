SELECT coalesce(health.product_type, warranty.product_type) AS product_type,
       ifnull(readings, 0) AS readings, crash_rate, avg_disconnects,
       ifnull(claims, 0) AS claims, ifnull(approved_claims, 0) AS approved_claims,
       claim_rate_per_1k_orders
FROM (
    SELECT product_type, count(*) AS readings,
           avg(crash_flag) AS crash_rate, avg(bt_disconnects) AS avg_disconnects
    FROM {{enrich_telemetry}}
    GROUP BY product_type
) health
FULL JOIN {{warranty_claim_rate}} warranty
    ON health.product_type IS NOT DISTINCT FROM warranty.product_type
