SELECT table_name, row_count, row_count - dated AS undated_rows,
       ifnull(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'order_fulfillment', count(*), count(order_dt), sum(is_late) FROM {{order_fulfillment}}
    UNION ALL
    SELECT 'funnel_daily', count(*), count(event_date), sum(product_view)
    FROM {{funnel_daily_strict}}
    UNION ALL
    SELECT 'device_health_daily', count(*), count(telemetry_date), sum(rows)
    FROM {{device_health_daily}}
) totals(table_name, row_count, dated, total)
