{{table_flag_counts: dim_product; silver_product}}
UNION ALL {{table_flag_counts: dim_sales_channel; silver_sales_channel}}
UNION ALL {{table_flag_counts: dim_device; silver_device}}
UNION ALL {{table_flag_counts: fact_orders; silver_orders}}
UNION ALL {{table_flag_counts: fact_shipments; silver_shipments}}
UNION ALL {{table_flag_counts: fact_web_events; silver_web_events}}
UNION ALL {{table_flag_counts: fact_warranty_claims; silver_warranty}}
UNION ALL SELECT 'dim_campaign', 'none', count(*), 0 FROM dim_campaign
UNION ALL SELECT 'fact_device_telemetry', 'none', count(*), 0 FROM fact_device_telemetry
UNION ALL SELECT 'fact_firmware_updates', 'none', count(*), 0 FROM fact_firmware_updates
UNION ALL SELECT 'fact_campaign_performance', 'none', count(*), 0 FROM fact_campaign_performance
UNION ALL SELECT 'fact_demand_forecast_vs_actual', 'none', count(*), 0
          FROM fact_demand_forecast_vs_actual
