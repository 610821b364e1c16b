SELECT order_id_clean,
       max(ship_dt) AS ship_dt,
       max(promised_dt) AS promised_dt,
       max(actual_dt) AS actual_dt,
       avg(shipping_cost_num) AS shipping_cost_num,
       any_value(carrier ORDER BY source_row DESC) AS carrier,
       any_value(warehouse_id_clean ORDER BY source_row DESC) AS warehouse_id
FROM {{silver_shipments}}
GROUP BY order_id_clean
