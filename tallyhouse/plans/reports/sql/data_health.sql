WITH orphans AS MATERIALIZED {{orphan_rows}}
SELECT metric, {{value_ratio: affected; total; 4}} AS value
FROM (
    SELECT 'web_customer_null_rate', count(*) - count(customer_id), count(*) FROM fact_web_events
    UNION ALL
    SELECT 'purchase_missing_order_rate', count(*) - count(order_id), count(*)
    FROM fact_web_events WHERE event_type = 'purchase'
    UNION ALL
    SELECT 'shipments_without_orders_rate', count(*), (SELECT count(*) FROM fact_shipments)
    FROM orphans WHERE table_name = 'fact_shipments'
    UNION ALL
    SELECT 'warranty_without_orders_rate', count(*), (SELECT count(*) FROM fact_warranty_claims)
    FROM orphans WHERE table_name = 'fact_warranty_claims'
) counts(metric, affected, total)
ORDER BY metric
