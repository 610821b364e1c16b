WITH sold AS (
    SELECT product_type, count(DISTINCT order_id_clean) AS orders
    FROM {{silver_orders}} JOIN dim_product ON dim_product.product_id = product_id_clean
    GROUP BY product_type
)
SELECT product_type,
       count(*) AS claims,
       count(*) FILTER (warranty_approved = 1) AS approved_claims,
       {{value_ratio: 1000 * count(*); any_value(orders); 2}} AS claim_rate_per_1k_orders
FROM {{enrich_warranty_claims}} LEFT JOIN sold USING (product_type)
GROUP BY product_type
