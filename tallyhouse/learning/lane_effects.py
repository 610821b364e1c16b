"""Decompose late delivery rates into carrier and warehouse effects.

The model ``is_late = carrier_rate + warehouse_effect`` is fitted by least squares, with per-lane
counts as sufficient statistics. Given the warehouse effects, a carrier's rate is a simple mean, so
only the effects are solved for. The conjugate gradient method finds the solution with minimum
row-weighted norm, whose effects average 0 within each connected component of lanes.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import named_columns
from tallyhouse.models.delivery import LANE_KEYS, lane_deliveries
from tallyhouse.runtime import keeps_only_its_result, materialize, create_rolling_store

_TOLERANCE = 1e-13
# Exact arithmetic needs at most one iteration per warehouse. Allow this many more without
# progress before treating the solver as stalled.
_EXTRA_ITERATIONS = 10


class ConvergenceError(ArithmeticError):
    """An iterative solver stalled before reaching its tolerance."""


def _demean_by_carrier(lanes: DataFrame, value: str) -> DataFrame:
    """Subtract the carrier mean from ``value``; return its ``mean`` and ``rows`` per warehouse."""
    carrier_means = lanes.groupBy("carrier").agg(
        *named_columns(carrier_mean=f"sum(delivered * {value}) / sum(delivered)")
    )
    mean = f"sum(delivered * ({value} - carrier_mean)) / sum(delivered)"
    return (
        lanes.join(carrier_means, "carrier")
        .groupBy("warehouse_id")
        .agg(*named_columns(rows="sum(delivered)", mean=mean))
    )


def _solve_warehouse_effects(lanes: DataFrame, tolerance: float) -> DataFrame:
    """Solve the normal equations, keeping vectors in DataFrames to scale to any number of lanes."""

    def weighted_sum(df: DataFrame, expr: str) -> float:
        return df.selectExpr(f"coalesce(sum(rows * {expr}), 0)").first()[0]

    checkpoint = create_rolling_store(lanes.sparkSession)
    state = checkpoint(
        _demean_by_carrier(lanes, "late / delivered").selectExpr(
            "warehouse_id",
            "rows",
            "0D AS warehouse_effect",
            "mean AS residual",
            "mean AS heading",
        )
    )
    error, row_count, warehouse_count = state.selectExpr(
        "coalesce(sum(rows * residual * residual), 0)",
        "coalesce(sum(rows), 0)",
        "count(*)",
    ).first()
    ref_error, stalled_steps = error, 0
    while error > tolerance**2 * row_count:
        direction_df = lanes.join(
            state.select("warehouse_id", "heading"), "warehouse_id"
        )
        matvec_df = _demean_by_carrier(direction_df, "heading").drop("rows")
        state = checkpoint(state.join(matvec_df, "warehouse_id"))
        curvature = weighted_sum(state, "heading * mean")
        ref_error, stalled_steps = (
            (error, 0) if error < ref_error / 2 else (ref_error, stalled_steps + 1)
        )
        if not curvature > 0 or stalled_steps > warehouse_count + _EXTRA_ITERATIONS:
            raise ConvergenceError(
                f"The lane effects are stuck at a squared error of {error:g}"
            )
        step_size = error / curvature
        residual = f"(residual - {step_size!r}D * mean)"
        previous_error = error
        error = weighted_sum(state, f"{residual} * {residual}")
        state = state.selectExpr(
            "warehouse_id",
            "rows",
            f"warehouse_effect + {step_size!r}D * heading AS warehouse_effect",
            f"{residual} AS residual",
            f"{residual} + {error / previous_error!r}D * heading AS heading",
        )
    return state.select("warehouse_id", "warehouse_effect")


def with_lane_effects(lanes: DataFrame, tolerance: float = _TOLERANCE) -> DataFrame:
    """Add ``carrier_rate``, ``warehouse_effect`` and their sum to materialized ``lane_deliveries``.

    Raises ``ConvergenceError`` if the warehouses' mean residuals do not get within ``tolerance``.
    """
    fitted_df = lanes.join(_solve_warehouse_effects(lanes, tolerance), "warehouse_id")
    carrier_rates = fitted_df.groupBy("carrier").agg(
        *named_columns(
            carrier_rate="sum(late - delivered * warehouse_effect) / sum(delivered)"
        )
    )
    return fitted_df.join(carrier_rates, "carrier").select(
        *lanes.columns,
        "carrier_rate",
        "warehouse_effect",
        *named_columns(expected_late_rate="carrier_rate + warehouse_effect"),
    )


@keeps_only_its_result
def lane_root_cause(fulfillment: DataFrame) -> DataFrame:
    """Return each lane's late rate with its fitted carrier and warehouse components."""
    lanes = materialize(lane_deliveries(fulfillment))
    return with_lane_effects(lanes).selectExpr(
        *LANE_KEYS,
        "delivered",
        "late / delivered AS late_rate",
        "carrier_rate",
        "warehouse_effect",
        "expected_late_rate",
    )
