{{flag_value_counts: dim_device; silver_device; activated_date; is_activated_date_bad}}
UNION ALL {{flag_value_counts: dim_product; silver_product; launch_date; is_launch_date_bad}}
UNION ALL {{flag_value_counts: dim_product; silver_product; msrp; is_msrp_bad}}
UNION ALL {{flag_value_counts:
    dim_sales_channel; silver_sales_channel; launch_date; is_launch_date_bad}}
UNION ALL {{flag_value_counts: fact_orders; silver_orders; order_date; is_order_date_bad}}
UNION ALL {{flag_value_counts: fact_orders; silver_orders; delivery_date; is_delivery_date_bad}}
UNION ALL {{flag_value_counts: fact_orders; silver_orders; units_sold; is_units_sold_bad}}
UNION ALL {{flag_value_counts: fact_orders; silver_orders; unit_price; is_unit_price_bad}}
UNION ALL {{flag_value_counts: fact_orders; silver_orders; net_unit_price; is_net_unit_price_bad}}
UNION ALL {{flag_value_counts: fact_orders; silver_orders; discount_pct; is_discount_pct_bad}}
UNION ALL {{flag_value_counts: fact_orders; silver_orders; msrp; is_msrp_bad}}
UNION ALL {{flag_value_counts: fact_shipments; silver_shipments; order_id; is_order_id_format_bad}}
UNION ALL {{flag_value_counts:
    fact_warranty_claims; silver_warranty; order_id; is_order_prefix_bad}}
UNION ALL {{flag_value_counts: fact_web_events; silver_web_events; event_ts; is_event_ts_bad}}
UNION ALL {{flag_value_counts:
    fact_web_events; silver_web_events; customer_id; is_customer_id_prefix_bad}}
