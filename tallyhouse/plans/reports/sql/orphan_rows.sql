FROM (
    SELECT 'fact_shipments' AS table_name, shipment_id AS record_id, order_id, order_id_clean,
           is_order_id_format_bad AS is_malformed
    FROM {{silver_shipments}}
    UNION ALL
    SELECT 'fact_warranty_claims', claim_id, order_id, order_id_clean, is_order_prefix_bad
    FROM {{silver_warranty}}
) ANTI JOIN {{silver_orders}} USING (order_id_clean)
