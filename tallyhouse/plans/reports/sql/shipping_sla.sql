SELECT carrier, warehouse_id,
       count(*) AS shipments,
       {{value_ratio: sum(is_late); count(*); 4}} AS late_rate,
       {{value_ratio: sum(days_late); count(days_late); 2}} AS avg_days_late,
       sum(is_late)::BIGINT AS late_shipments
FROM {{lane_order_lines}}
GROUP BY ALL
