-- Each registered device with the type of its smallest product id.
SELECT device_id_clean, product_type
FROM (SELECT device_id_clean, min(product_id_clean) AS smallest FROM {{silver_device}} GROUP BY ALL)
LEFT JOIN dim_product ON product_id = smallest
