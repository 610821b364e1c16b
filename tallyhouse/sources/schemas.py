"""Source table names and schemas."""

from pyspark.sql import DataFrame, SparkSession

# All extracts expected in a complete delivery.
MANIFEST = (
    "dim_campaign",
    "dim_customer",
    "dim_device",
    "dim_page",
    "dim_product",
    "dim_sales_channel",
    "dim_supplier",
    "dim_warehouse",
    "fact_campaign_performance",
    "fact_demand_forecast_vs_actual",
    "fact_device_telemetry",
    "fact_firmware_updates",
    "fact_inventory_snapshot",
    "fact_manufacturing_throughput",
    "fact_orders",
    "fact_product_reviews",
    "fact_shipments",
    "fact_support",
    "fact_warranty_claims",
    "fact_web_events",
)

# IDs, dates and manually entered amounts are deliberately kept as raw strings so that the silver
# layer can flag values it cannot parse. Undeclared tables and columns load as strings.
SCHEMAS = {
    "dim_campaign": """
        campaign_id string, campaign_name string, campaign_type string, objective string,
        start_date string, end_date string""",
    "dim_customer": "customer_id string, signup_date string",
    "dim_device": "device_id string, product_id string, activated_date string",
    "dim_page": "page_id string, page_path string, page_type string",
    "dim_product": """
        product_id string, product_name string, product_type string, product_line string,
        launch_date string, msrp string, primary_supplier_id string, is_active int""",
    "dim_sales_channel": """
        sales_channel_id string, channel_name string, channel_type string, channel_subtype string,
        scope string, launch_date string, active_flag int""",
    "dim_supplier": """
        supplier_id string, supplier_name string, country string, sla_days bigint,
        onboarding_year bigint""",
    "dim_warehouse": "warehouse_id string, region string, type string",
    "fact_campaign_performance": """
        campaign_id string, report_date string, region string, impressions bigint, clicks bigint,
        conversions bigint, spend string, attributed_revenue double""",
    "fact_demand_forecast_vs_actual": """
        forecast_id string, month string, region string, product_type string,
        forecast_units bigint, actual_units string, forecast_version string""",
    "fact_device_telemetry": """
        telemetry_id string, device_id string, telemetry_ts string, temp_c string,
        bt_disconnects bigint, crash_flag int, load_date date""",
    "fact_firmware_updates": """
        update_id string, device_id string, update_ts string, firmware_version string,
        success_flag int""",
    "fact_orders": """
        order_id string, customer_id string, product_id string, sales_channel_id string,
        attributed_campaign_id string, order_date string, delivery_date string, return_date string,
        return_flag int, units_sold string, unit_price string, net_unit_price string,
        discount_pct string, msrp string, load_date date""",
    "fact_shipments": """
        source_row bigint, shipment_id string, order_id string, warehouse_id string,
        carrier string, ship_date string, promised_delivery_date string,
        actual_delivery_date string, shipping_cost string, load_date date""",
    "fact_warranty_claims": """
        claim_id string, order_id string, device_id string, claim_date string,
        warranty_approved int, issue_text string""",
    "fact_web_events": """
        event_id string, event_ts string, event_type string, session_id string, customer_id string,
        order_id string, product_id string, campaign_id string, sales_channel_id string,
        page_path string, event_value string, load_date date""",
}

# Columns needed to clean or report on each source. All other columns are optional.
REQUIRED_COLUMNS = {
    "dim_campaign": "campaign_id campaign_name objective",
    "dim_customer": "customer_id signup_date",
    "dim_device": "device_id product_id activated_date",
    "dim_page": "page_id",
    "dim_product": "product_id product_type launch_date msrp primary_supplier_id",
    "dim_sales_channel": "sales_channel_id channel_name launch_date",
    "dim_supplier": "supplier_id",
    "dim_warehouse": "warehouse_id",
    "fact_campaign_performance": (
        "campaign_id region impressions clicks conversions spend attributed_revenue"
    ),
    "fact_demand_forecast_vs_actual": "month region product_type forecast_units actual_units",
    "fact_device_telemetry": "telemetry_id device_id telemetry_ts bt_disconnects crash_flag",
    "fact_firmware_updates": "update_ts",
    "fact_orders": "order_id order_date delivery_date",
    "fact_shipments": "order_id carrier ship_date promised_delivery_date actual_delivery_date",
    "fact_warranty_claims": "order_id claim_date",
    "fact_web_events": "event_ts event_type customer_id",
}

# Sources that no model reads, so they are optional in a data folder.
SIDE_TABLES = (
    "dim_customer",
    "dim_page",
    "dim_supplier",
    "dim_warehouse",
    "fact_inventory_snapshot",
    "fact_manufacturing_throughput",
    "fact_product_reviews",
    "fact_support",
)

# The ordering column for each table in which later rows override earlier ones.
POSITION_COLUMNS = {"fact_shipments": "source_row"}


def column_types(table: str) -> dict[str, str]:
    """Return a mapping of the table's column names to their declared types."""
    columns = SCHEMAS[table].split(",") if table in SCHEMAS else []
    return dict(column.split() for column in columns)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    columns = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in column_types(table).items()
    )
    return spark.range(0).selectExpr(*columns)
