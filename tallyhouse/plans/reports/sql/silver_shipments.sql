SELECT *,
       {{value_as_id: order_id}} AS order_id_clean,
       {{value_as_id: warehouse_id}} AS warehouse_id_clean,
       {{value_as_time: ship_date}} AS ship_dt,
       {{value_as_time: promised_delivery_date}} AS promised_dt,
       {{value_as_time: actual_delivery_date}} AS actual_dt,
       {{value_as_number: replace(shipping_cost, '$', '')}} AS shipping_cost_num,
       if(order_id LIKE '%ORD%' AND order_id NOT LIKE '%-%', 1, 0) AS is_order_id_format_bad
FROM fact_shipments
