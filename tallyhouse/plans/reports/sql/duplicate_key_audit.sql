{{repeated_keys: dim_product; product_id}}
UNION ALL {{repeated_keys: dim_sales_channel; sales_channel_id}}
UNION ALL {{repeated_keys: dim_campaign; campaign_id}}
UNION ALL {{repeated_keys: dim_device; device_id}}
UNION ALL {{repeated_keys: fact_orders; order_id}}
UNION ALL {{repeated_keys: fact_shipments; shipment_id}}
UNION ALL {{repeated_keys: fact_web_events; event_id}}
UNION ALL {{repeated_keys: fact_device_telemetry; telemetry_id}}
UNION ALL {{repeated_keys: fact_warranty_claims; claim_id}}
