SELECT column_name, raw_value,
       if(column_name = 'device_id', lower({{value_as_id: raw_value}}), {{value_as_id: raw_value}})
           AS clean_value,
       count(*) AS row_count
FROM (
    SELECT 'order_id' AS column_name, order_id AS raw_value FROM fact_orders
    UNION ALL SELECT 'customer_id', customer_id FROM fact_web_events
    UNION ALL SELECT 'session_id', session_id FROM fact_web_events
    UNION ALL SELECT 'device_id', device_id FROM fact_device_telemetry
)
GROUP BY column_name, raw_value
