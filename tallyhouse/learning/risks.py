"""Risk models for late deliveries, order returns and warranty claims."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import clamp, flag
from tallyhouse.functions.sql import named_columns
from tallyhouse.functions.timestamps import midnight_literal
from tallyhouse.learning.classifier import fit_and_score
from tallyhouse.learning.evaluation import Prediction
from tallyhouse.learning.limits import Limits
from tallyhouse.models.delivery import NORMALIZED_CARRIER
from tallyhouse.models.devices import (
    MEANS,
    MERGED_TOTALS,
    totals_per_device,
    flag_implausible_temperatures,
)
from tallyhouse.models.dimensions import DEVICE_KEY, with_device_type, with_product_type
from tallyhouse.models.fulfillment import IS_RETURNED
from tallyhouse.runtime import materialize


class _SignalSpec(NamedTuple):
    """Shrinkage and scaling parameters for a telemetry signal in the claim model.

    When the count in column ``readings`` equals ``trusted_from``, the device and product type means
    have equal weight. ``unit`` is a typical difference between devices, used for feature scaling.
    """

    readings: str
    trusted_from: int
    unit: float


_SIGNALS = {
    "crash_rate": _SignalSpec("crash_readings", 20, 0.05),
    "avg_disconnects": _SignalSpec("disconnect_readings", 3, 0.5),
    "avg_temp_c": _SignalSpec("degree_readings", 3, 2.0),
    "implausible_rate": _SignalSpec("readings", 20, 0.05),
}
_MEANS = MEANS | {"implausible_rate": "implausible / readings"}


def _log_price_bucket(amount: str, limits: Limits) -> str:
    return f"rint(2 * log1p({clamp(amount, *limits.price)})) / 2"


def predict_late_delivery(
    shipments: DataFrame, cutoff: date, limits: Limits = Limits()
) -> Prediction:
    """Score parcels shipped on or after ``cutoff``, using only features known at dispatch.

    The model is trained on parcels delivered before the cutoff.
    """
    cutoff_ts = midnight_literal(cutoff)
    base_cols = ["source_row", "carrier", "warehouse_id_clean", "shipping_cost_num"]
    time_cols = ["ship_dt", "promised_dt", "actual_dt"]
    parcels = materialize(
        shipments.select(
            *base_cols,
            *time_cols,
            *named_columns(was_late="int(actual_dt > promised_dt)"),
        )
    ).filter("promised_dt IS NOT NULL")
    days_allowed = clamp(
        "datediff(date(promised_dt), date(ship_dt))", *limits.days_allowed
    )
    features = {
        "carrier": NORMALIZED_CARRIER,
        "warehouse": "warehouse_id_clean",
        "days_allowed": f"string({days_allowed})",
        "weekday": "string(weekday(date(ship_dt)))",
        "month": "string(month(date(ship_dt)))",
        "cost": f"string({_log_price_bucket('shipping_cost_num', limits)})",
    }
    return fit_and_score(
        parcels.filter(f"ship_dt < {cutoff_ts} AND actual_dt < {cutoff_ts}"),
        parcels.filter(f"ship_dt >= {cutoff_ts}"),
        features,
        outcome="was_late",
        probability="late_probability",
        keep=["source_row", "was_late"],
    )


def predict_return_risk(
    fulfillment: DataFrame, products: DataFrame, cutoff: date, limits: Limits = Limits()
) -> Prediction:
    """Score order lines placed on or after ``cutoff`` with a model trained on earlier ones."""
    passthrough_cols = [
        "order_id_clean",
        "product_id_clean",
        "order_dt",
        "is_late",
        "was_returned",
    ]
    features = {
        "product_type": "product_type",
        "channel": "sales_channel_id_clean",
        "late": "double(is_late)",
        "discount_tenths": f"rint(20 * {clamp('discount_pct_num', *limits.discount)}) / 2",
        "price": f"string({_log_price_bucket('net_unit_price_num', limits)})",
    }
    order_lines = with_product_type(fulfillment, products).select(
        "*", *named_columns(was_returned=flag(IS_RETURNED))
    )
    order_lines = materialize(
        order_lines.select(*passthrough_cols, *named_columns(**features))
    )
    return fit_and_score(
        order_lines.filter(f"order_dt < {midnight_literal(cutoff)}"),
        order_lines.filter(f"order_dt >= {midnight_literal(cutoff)}"),
        {name: name for name in features},
        outcome="was_returned",
        probability="return_probability",
        keep=passthrough_cols,
    )


def _build_device_snapshots(
    telemetry: DataFrame, claims: DataFrame, cutoff: date, months: int
) -> DataFrame:
    """Build device snapshots as of ``months`` before the cutoff (0) and as of the cutoff (1).

    Period 0 covers all history before snapshot 0. Periods 1 and 2 cover the ``months`` after
    snapshots 0 and 1 respectively. Later and undated rows fall in period 3, which is ignored.
    """

    def build_period_expr(time_col: str) -> str:
        ends = (
            f"{midnight_literal(cutoff)} + INTERVAL '{step * months}' MONTH"
            for step in (-1, 0, 1)
        )
        when_clauses = " ".join(
            f"WHEN {time_col} < {end} THEN {i}" for i, end in enumerate(ends)
        )
        return f"CASE {when_clauses} ELSE 3 END"

    snapshot_expr = "explode(array(0, 1)) AS snapshot"
    telemetry_totals = (
        totals_per_device(
            telemetry,
            period=build_period_expr("telemetry_ts_dt"),
            apart="is_temp_implausible",
        )
        .selectExpr("*", snapshot_expr)
        .filter(f"period <= snapshot AND {DEVICE_KEY} IS NOT NULL")
        .groupBy(DEVICE_KEY, "snapshot")
        .agg(
            *named_columns(
                **MERGED_TOTALS, implausible="sum(IF(apart = 1, readings, 0))"
            )
        )
    )
    claim_history = (
        claims.selectExpr(DEVICE_KEY, f"{build_period_expr('claim_dt')} AS period")
        .selectExpr("*", snapshot_expr)
        .groupBy(DEVICE_KEY, "snapshot")
        .agg(
            *named_columns(
                earlier="count_if(period <= snapshot)",
                later="bool_or(period = snapshot + 1)",
            )
        )
    )
    return telemetry_totals.join(
        claim_history, [DEVICE_KEY, "snapshot"], "left"
    ).select(
        DEVICE_KEY,
        "snapshot",
        *(signal.readings for signal in _SIGNALS.values()),
        *named_columns(
            **_MEANS, earlier_claims="coalesce(earlier, 0)", was_claimed=flag("later")
        ),
    )


def predict_warranty_claim(
    telemetry: DataFrame,
    claims: DataFrame,
    devices: DataFrame,
    products: DataFrame,
    cutoff: date,
    months: int = 6,
    limits: Limits = Limits(),
) -> Prediction:
    """Score devices with telemetry before ``cutoff`` for claim risk in the following ``months``.

    The model is trained on the previous period's snapshot, so all training data predates the
    cutoff. Features include a device's prior claims and its deviation from the product type mean
    in crash rate, disconnects, temperature and rate of implausible temperature readings.
    """
    readings = flag_implausible_temperatures(telemetry, *limits.plausible_degrees)
    raw_snapshots = _build_device_snapshots(readings, claims, cutoff, months)
    enriched_snapshots = with_device_type(raw_snapshots, devices, products)
    snapshots = materialize(enriched_snapshots.fillna({"product_type": ""}))
    baselines = snapshots.groupBy("snapshot", "product_type").agg(
        *named_columns(**{f"usual_{metric}": f"avg({metric})" for metric in _MEANS})
    )
    model_input = snapshots.join(materialize(baselines), ["snapshot", "product_type"])

    def build_deviation_expr(metric: str, signal: _SignalSpec) -> str:
        weight = f"{signal.readings} / ({signal.readings} + {signal.trusted_from})"
        scaled_deviation = f"{weight} * ({metric} - usual_{metric}) / {signal.unit}"
        return clamp(scaled_deviation, *limits.device_excess)

    features = {
        metric: build_deviation_expr(metric, signal)
        for metric, signal in _SIGNALS.items()
    }
    features["product_type"] = "product_type"
    features["claims"] = clamp("earlier_claims", *limits.earlier_claims)
    return fit_and_score(
        model_input.filter("snapshot = 0"),
        model_input.filter("snapshot = 1"),
        features,
        outcome="was_claimed",
        probability="claim_probability",
        keep=[DEVICE_KEY, "was_claimed"],
    )
