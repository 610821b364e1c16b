SELECT column_name, raw_value,
       {{value_as_time: raw_value}} AS parsed_dt,
       {{value_is_bad: raw_value; parsed_dt}} AS is_bad,
       row_count
FROM (
    SELECT column_name, raw_value, count(*) AS row_count
    FROM (
        SELECT 'order_date' AS column_name, order_date AS raw_value FROM fact_orders
        UNION ALL SELECT 'actual_delivery_date', actual_delivery_date FROM fact_shipments
        UNION ALL SELECT 'event_ts', event_ts FROM fact_web_events
    )
    GROUP BY ALL
)
