SELECT column_name, raw_value,
       {{value_as_number: replace(raw_value, unit, '')}} AS parsed_num,
       {{value_is_bad: raw_value; parsed_num}} AS is_bad,
       row_count
FROM (
    SELECT column_name, raw_value, unit, count(*) AS row_count
    FROM (
        SELECT 'units_sold' AS column_name, units_sold AS raw_value, '' AS unit FROM fact_orders
        UNION ALL SELECT 'net_unit_price', net_unit_price, '' FROM fact_orders
        UNION ALL SELECT 'shipping_cost', shipping_cost, '$' FROM fact_shipments
        UNION ALL SELECT 'temp_c', temp_c, 'C' FROM fact_device_telemetry
    )
    GROUP BY ALL
)
