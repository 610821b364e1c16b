"""Product quality metrics from warranty claims and device telemetry."""

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import flag, round_half_up, rounded_ratio
from tallyhouse.functions.sql import SqlModel, named_columns
from tallyhouse.models.devices import MEANS, totals_per_type
from tallyhouse.models.dimensions import DEVICE_KEY, device_products
from tallyhouse.operators.lookback import compute_lookback_totals
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import get_top_rows


@SqlModel
def claim_rate(
    fact_warranty_claims: str, dim_device: str, dim_product: str, fact_orders: str
) -> str:
    """Compute claims, approvals and claims per thousand orders for each product type with claims.

    A claim's product type comes from its device; its order id is not used.
    """
    return f"""
        SELECT product_type, claims, approved_claims,
               {rounded_ratio("1000 * claims", "orders", 2)} AS claim_rate_per_1k_orders
        FROM (
            SELECT product_type, sum(filed) AS claims, sum(approved) AS approved_claims
            FROM (
                SELECT {DEVICE_KEY}, count(*) AS filed, count_if(warranty_approved = 1) AS approved
                FROM {fact_warranty_claims}
                GROUP BY {DEVICE_KEY}
            )
            LEFT JOIN ({device_products.sql(dim_device)}) device USING ({DEVICE_KEY})
            LEFT JOIN {dim_product} product ON product.product_id = device.product_id_clean
            GROUP BY product_type
        )
        LEFT JOIN (
            SELECT product_type, count(DISTINCT order_id_clean) AS orders
            FROM (SELECT order_id_clean, product_id_clean AS product_id FROM {fact_orders})
            JOIN {dim_product} USING (product_id)
            GROUP BY product_type
        ) USING (product_type)
    """


@SqlModel
def product_quality(
    device_health_daily: str,
    fact_warranty_claims: str,
    dim_device: str,
    dim_product: str,
    fact_orders: str,
) -> str:
    """Join rounded daily device health to the claim metrics of each product type.

    The claim metrics are all-time values repeated on every date, so they must not be summed.
    """
    claim_rate_sql = claim_rate.sql(
        fact_warranty_claims, dim_device, dim_product, fact_orders
    )
    return f"""
        SELECT health.*, claims, approved_claims, claim_rate_per_1k_orders
        FROM ({rounded_health.sql(device_health_daily)}) health
        LEFT JOIN ({claim_rate_sql}) warranty ON warranty.product_type = health.product_type
    """


@SqlModel
def rounded_health(device_health_daily: str) -> str:
    """Round the daily device health metrics for display in dashboards."""
    decimal_places = {"avg_disconnects": 3, "crash_rate": 4, "avg_temp_c": 2}
    rounded_means = ", ".join(
        f"{round_half_up(column, scale)} AS {column}"
        for column, scale in decimal_places.items()
    )
    return f"""
        SELECT telemetry_date AS date, product_type, rows AS telemetry_rows, {rounded_means}
        FROM {device_health_daily}
    """


def crash_hotspots(health: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top (date, product type) rows by crash rate, then by average disconnects."""
    hotspots = get_top_rows(
        rounded_health(health),
        ["crash_rate", "avg_disconnects"],
        ["date", "product_type"],
        limit,
    )
    return hotspots.select(
        "date",
        "product_type",
        "crash_rate",
        "avg_disconnects",
        "avg_temp_c",
        "telemetry_rows",
    )


def by_product_type(
    telemetry: DataFrame,
    claims: DataFrame,
    devices: DataFrame,
    products: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Summarize all crashes, disconnects and claims per product type, counting each claim once."""
    health = totals_per_type(telemetry, devices, products)
    return (
        health.unionByName(
            claim_rate(claims, devices, products, orders), allowMissingColumns=True
        )
        .groupBy("product_type")
        .agg(
            *named_columns(
                readings="coalesce(max(readings), 0)",
                crash_rate=f"max({MEANS['crash_rate']})",
                avg_disconnects=f"max({MEANS['avg_disconnects']})",
                claims="coalesce(max(claims), 0)",
                approved_claims="coalesce(max(approved_claims), 0)",
                claim_rate_per_1k_orders="max(claim_rate_per_1k_orders)",
            )
        )
    )


def pre_claim_telemetry(
    claims: DataFrame, telemetry: DataFrame, days: int = 30
) -> DataFrame:
    """Aggregate each claim's device telemetry over the ``days`` before the claim."""
    claims = claims.select("claim_id", DEVICE_KEY, "claim_dt", "warranty_approved")
    lookback_totals = compute_lookback_totals(
        claims,
        telemetry.withColumnRenamed("telemetry_ts_dt", "claim_dt"),
        key=DEVICE_KEY,
        time="claim_dt",
        days=days,
        sums={
            "readings": "1",
            "crashes": flag("crash_flag = 1"),
            "disconnects": "double(bt_disconnects)",
            "disconnect_readings": flag("bt_disconnects IS NOT NULL"),
        },
        maxima={"max_temp_c": "temp_c_num"},
    )
    return lookup(claims, lookback_totals, [DEVICE_KEY, "claim_dt"]).select(
        *claims.columns,
        *named_columns(
            readings="coalesce(readings, 0)",
            crashes="coalesce(crashes, 0)",
            avg_disconnects=MEANS["avg_disconnects"],
        ),
        "max_temp_c",
    )
