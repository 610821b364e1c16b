"""Device health and firmware metrics from telemetry.

Telemetry can be heavily skewed toward a single device. Readings are therefore pre-aggregated per
device before any join, and means are derived from those partial sums.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import exact_sum
from tallyhouse.functions.sql import named_columns
from tallyhouse.models.dimensions import DEVICE_KEY, with_device_type
from tallyhouse.operators.asof import join_latest

READING_DAY = {"telemetry_date": "date(telemetry_ts_dt)"}

# Partial aggregates over readings, the expressions that merge them, and the derived means.
READING_TOTALS = {
    "readings": "count(*)",
    "rows": "count(telemetry_id)",
    "disconnects": "sum(double(bt_disconnects))",
    "disconnect_readings": "count(bt_disconnects)",
    "crashes": "sum(double(crash_flag))",
    "crash_readings": "count(crash_flag)",
    "degrees": exact_sum("temp_c_num"),
    "degree_readings": "count(temp_c_num)",
}
MERGED_TOTALS = {name: f"sum({name})" for name in READING_TOTALS} | {
    "degrees": exact_sum("degrees")
}
MEANS = {
    "avg_disconnects": "try_divide(disconnects, disconnect_readings)",
    "crash_rate": "try_divide(crashes, crash_readings)",
    "avg_temp_c": "try_divide(degrees, degree_readings)",
}


def flag_implausible_temperatures(
    telemetry: DataFrame, min_temp: float, max_temp: float
) -> DataFrame:
    """Set out-of-range ``temp_c_num`` values to null and flag them in ``is_temp_implausible``.

    Whether fault codes or real temperatures, these outliers would distort the mean. The flag is
    null when the temperature is null. The marts report all values unfiltered.
    """
    out_of_range = f"temp_c_num NOT BETWEEN {min_temp} AND {max_temp}"
    return telemetry.selectExpr(
        "* EXCEPT (temp_c_num)",
        f"IF({out_of_range}, NULL, temp_c_num) AS temp_c_num",
        f"int({out_of_range}) AS is_temp_implausible",
    )


def totals_per_device(telemetry: DataFrame, **keys: str) -> DataFrame:
    """Aggregate ``READING_TOTALS`` by device and any extra ``keys`` (SQL expressions)."""
    return telemetry.groupBy(DEVICE_KEY, *named_columns(**keys)).agg(
        *named_columns(**READING_TOTALS)
    )


def totals_per_type(
    telemetry: DataFrame, devices: DataFrame, products: DataFrame, **keys: str
) -> DataFrame:
    """Aggregate ``READING_TOTALS`` by product type and any extra ``keys`` (SQL expressions)."""
    enriched = with_device_type(totals_per_device(telemetry, **keys), devices, products)
    return enriched.groupBy(*keys, "product_type").agg(*named_columns(**MERGED_TOTALS))


def daily_means(totals: DataFrame) -> DataFrame:
    """Derive the daily device health table from totals per day and product type."""
    return totals.select(
        "telemetry_date", "product_type", *named_columns(**MEANS), "rows"
    )


def health_daily(
    telemetry: DataFrame, devices: DataFrame, products: DataFrame
) -> DataFrame:
    """Average disconnects, crashes and temperature per day and product type, keeping null keys."""
    return daily_means(totals_per_type(telemetry, devices, products, **READING_DAY))


def update_success(
    updates: DataFrame, devices: DataFrame, products: DataFrame
) -> DataFrame:
    """Count update attempts and successes per firmware version and product type.

    ``stuck_devices`` counts devices that attempted a version but never installed it successfully.
    """
    per_device = updates.groupBy(DEVICE_KEY, "firmware_version").agg(
        *named_columns(tries="count(*)", installs="count_if(success_flag = 1)")
    )
    return (
        with_device_type(per_device, devices, products)
        .groupBy("firmware_version", "product_type")
        .agg(
            *named_columns(
                attempts="sum(tries)",
                successes="sum(installs)",
                success_rate="sum(installs) / sum(tries)",
                devices=f"count({DEVICE_KEY})",
                stuck_devices=f"count({DEVICE_KEY}) FILTER (WHERE installs = 0)",
            )
        )
    )


def crash_rate_by_firmware(
    telemetry: DataFrame, updates: DataFrame, devices: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute crash rate and mean disconnects per firmware version and product type.

    An as-of join assigns each reading the version of the device's latest successful update, or
    null if there has been none yet.
    """
    installs = (
        updates.filter("success_flag = 1 AND firmware_version IS NOT NULL")
        .groupBy(DEVICE_KEY, *named_columns(time="update_ts_dt"))
        .agg(*named_columns(firmware_version="max(firmware_version)"))
    )
    per_timestamp = totals_per_device(telemetry, time="telemetry_ts_dt")
    per_device = (
        join_latest(per_timestamp, installs, [DEVICE_KEY], "time", "firmware_version")
        .groupBy(DEVICE_KEY, "firmware_version")
        .agg(*named_columns(**MERGED_TOTALS))
    )
    return (
        with_device_type(per_device, devices, products)
        .groupBy("firmware_version", "product_type")
        .agg(*named_columns(**MERGED_TOTALS, devices=f"count({DEVICE_KEY})"))
        .select(
            "firmware_version",
            "product_type",
            "readings",
            "devices",
            *named_columns(
                crash_rate=MEANS["crash_rate"], avg_disconnects=MEANS["avg_disconnects"]
            ),
        )
    )
