FROM {{shipping_sla}} ORDER BY late_rate DESC, carrier, warehouse_id LIMIT 10
