{{link_counts: fact_orders; product_id; dim_product; product_id}}
UNION ALL {{link_counts: fact_web_events; product_id; dim_product; product_id}}
UNION ALL {{link_counts: dim_device; product_id; dim_product; product_id}}
UNION ALL {{link_counts: fact_orders; sales_channel_id; dim_sales_channel; sales_channel_id}}
UNION ALL {{link_counts: fact_web_events; sales_channel_id; dim_sales_channel; sales_channel_id}}
UNION ALL {{link_counts: fact_orders; attributed_campaign_id; dim_campaign; campaign_id}}
UNION ALL {{link_counts: fact_web_events; campaign_id; dim_campaign; campaign_id}}
UNION ALL {{link_counts: fact_campaign_performance; campaign_id; dim_campaign; campaign_id}}
UNION ALL {{link_counts: fact_shipments; order_id; fact_orders; order_id}}
UNION ALL {{link_counts: fact_web_events; order_id; fact_orders; order_id}}
UNION ALL {{link_counts: fact_warranty_claims; order_id; fact_orders; order_id}}
UNION ALL {{link_counts: fact_device_telemetry; device_id; dim_device; device_id}}
UNION ALL {{link_counts: fact_firmware_updates; device_id; dim_device; device_id}}
UNION ALL {{link_counts: fact_warranty_claims; device_id; dim_device; device_id}}
