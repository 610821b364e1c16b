"""Detect devices and days with anomalous crashes, disconnects or temperature for their product type.

Units are compared as in a funnel plot with over-dispersion (Spiegelhalter, "Funnel plots for
comparing institutional performance", 2005). A deviation is scaled by two variance components:
sampling variance, which shrinks with more readings, and between-unit variance, which does not.
This avoids flagging a single bad reading or a device that merely has many readings.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import named_columns
from tallyhouse.learning.limits import Limits
from tallyhouse.models.devices import READING_DAY, flag_implausible_temperatures
from tallyhouse.models.dimensions import DEVICE_KEY, with_device_type
from tallyhouse.runtime import keeps_only_its_result, materialize

# Per-reading signal expressions. The last two count the invalid values the first three exclude.
_SIGNALS = {
    "crashes": "IF(crash_flag IN (0, 1), double(crash_flag), NULL)",
    "disconnects": "IF(bt_disconnects >= 0, double(bt_disconnects), NULL)",
    "temperature": "temp_c_num",
    "implausible_temperature": "double(is_temp_implausible)",
    "impossible_counts": "double(greatest(crash_flag NOT IN (0, 1), bt_disconnects < 0))",
}
# Differences under a tenth of a reading's standard deviation are negligible at any sample size.
_MIN_UNIT_VARIANCE = 0.01


def _aggregate_device_days(
    readings: DataFrame, devices: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the count, sum and sum of squares of each signal per device and day."""
    moments = {}
    for signal, value in _SIGNALS.items():
        moments[f"{signal}_readings"] = f"count({value})"
        moments[f"{signal}_total"] = f"sum({value})"
        moments[f"{signal}_squares"] = f"sum({value} * {value})"
    daily_df = readings.groupBy(DEVICE_KEY, *named_columns(**READING_DAY)).agg(
        *named_columns(**moments)
    )
    return with_device_type(daily_df, devices, products).select(
        *named_columns(type="coalesce(product_type, '')"),
        DEVICE_KEY,
        "telemetry_date",
        *moments,
    )


def _unpivot_signals(units: DataFrame, *keys: str) -> DataFrame:
    """Unpivot to one row per unit and signal, dropping those with no readings."""
    stack_args = ", ".join(
        f"'{s}', {s}_readings, {s}_total, {s}_squares" for s in _SIGNALS
    )
    stack_expr = (
        f"stack({len(_SIGNALS)}, {stack_args}) AS (signal, readings, total, squares)"
    )
    return units.selectExpr("type", *keys, stack_expr).filter("readings > 0")


def _compute_baselines(device_days: DataFrame, limits: Limits) -> DataFrame:
    """Compute a reading's ``expected`` value and ``variance`` per product type and signal."""
    weight = f"least(readings, {limits.full_weight_readings})"
    mean, mean_square = (
        f"sum({weight} * {moment} / readings) / sum({weight})"
        for moment in ("total", "squares")
    )
    variance = f"greatest({mean_square} - pow({mean}, 2), {limits.least_variance}D)"
    return (
        _unpivot_signals(device_days)
        .groupBy("type", "signal")
        .agg(*named_columns(expected=mean, variance=variance))
    )


def _compute_deviations(device_days: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each unit's ``deviation`` from baseline, in standard deviations of one reading."""
    unit_keys = (DEVICE_KEY, "telemetry_date")
    sums = named_columns(
        **{c: f"sum({c})" for c in device_days.columns if c not in ("type", *unit_keys)}
    )
    units = device_days.dropna(subset=unit_keys).selectExpr(
        "*", "'device_day' AS scope"
    )
    for scope, key in zip(("device", "day"), unit_keys):
        rollup_df = device_days.dropna(subset=[key]).groupBy("type", key).agg(*sums)
        units = units.unionByName(
            rollup_df.selectExpr("*", f"'{scope}' AS scope"), allowMissingColumns=True
        )
    units = _unpivot_signals(units, "scope", *unit_keys).selectExpr(
        "*", "total / readings AS observed"
    )

    # Counts are too skewed for a plain z-score, so use the Poisson deviance residual.
    half_deviance = (
        "IF(observed > 0, observed * ln(observed / expected), 0) - observed + expected"
    )
    deviance_residual = (
        f"sign(observed - expected) * sqrt(2 * greatest({half_deviance}, 0))"
    )
    z_score = "(observed - expected) / sqrt(variance)"
    return units.join(baselines, ["type", "signal"]).select(
        "*",
        *named_columns(
            deviation=f"IF(signal = 'temperature', {z_score}, {deviance_residual})"
        ),
    )


@keeps_only_its_result
def device_anomalies(
    telemetry: DataFrame,
    devices: DataFrame,
    products: DataFrame,
    threshold: float = 3.0,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return one row per anomalous unit and signal, with its ``score`` in standard deviations.

    ``scope`` gives the unit's grain: a ``device`` over all time, a ``device_day``, or a whole
    product type on one ``day``. Crashes and disconnects are flagged when high, and temperature
    when high or low. Implausible temperatures and impossible counts are excluded from those
    baselines, but are flagged when frequent. ``observed`` and ``expected`` are means per reading.
    """
    readings = flag_implausible_temperatures(telemetry, *limits.plausible_degrees)
    device_days = materialize(_aggregate_device_days(readings, devices, products))
    deviations = _compute_deviations(
        device_days, materialize(_compute_baselines(device_days, limits))
    )

    weight = f"pow(least(readings, {limits.full_weight_readings}), 2)"
    excess_variance = (
        f"pow(least(abs(deviation), {limits.ordinary_deviations}D), 2) - 1 / readings"
    )
    dispersion_df = deviations.groupBy("type", "signal", "scope").agg(
        *named_columns(
            between_units=f"sum({weight} * ({excess_variance})) / sum({weight})"
        )
    )
    score = f"deviation / sqrt(1 / readings + greatest(between_units, {_MIN_UNIT_VARIANCE}))"
    return (
        deviations.join(materialize(dispersion_df), ["type", "signal", "scope"])
        .select(
            "scope",
            *named_columns(product_type="nullif(type, '')"),
            DEVICE_KEY,
            "telemetry_date",
            "signal",
            "readings",
            "observed",
            "expected",
            *named_columns(score=score),
        )
        .filter(f"IF(signal = 'temperature', abs(score), score) >= {threshold}")
    )
