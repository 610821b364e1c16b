"""Minimum-cost reallocation of each warehouse's volume to carriers with better on-time rates.

This is a linear programme in which the on-time target is the only constraint coupling the
warehouses. Lagrangian relaxation replaces it with a penalty per late order, so each warehouse can
allocate volume greedily in order of cost plus lateness penalty. Spark evaluates many penalties in
parallel, and the plan interpolates between the two adjacent solutions that bracket the target.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import clamp
from tallyhouse.functions.sql import named_columns
from tallyhouse.learning.lane_effects import with_lane_effects
from tallyhouse.learning.limits import Limits
from tallyhouse.models.delivery import NORMALIZED_CARRIER, UNKNOWN, lane_deliveries
from tallyhouse.runtime import keeps_only_its_result, materialize

# Number of deliveries at which a lane's observed rate and cost get the same weight as the priors.
_PRIOR_DELIVERIES = 30
_PRICES_PER_PASS = 129
# Stop searching once the bound on the optimality gap is within this fraction of total cost.
_COST_TOLERANCE = 1e-9
# Margin in percentage points, so that rounding cannot push the plan outside the target range.
_MARGIN_POINTS = 0.01

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RebalancingGoal:
    """Target on-time gain in percentage points, and maximum relative volume change per lane."""

    least_points: float = 3.0
    most_points: float = 5.0
    most_cut: float = 0.5
    most_growth: float = 0.5


def _aggregate_lanes(fulfillment: DataFrame, limits: Limits) -> DataFrame:
    """Aggregate deliveries per lane, normalizing each carrier to its most common spelling."""
    cost = clamp("shipping_cost_num", *limits.shipping_cost)
    lanes = lane_deliveries(fulfillment, mean_cost=f"avg({cost})")
    keyed_lanes = materialize(lanes).select("*", *named_columns(key=NORMALIZED_CARRIER))
    mean_cost = "try_divide(sum(delivered * mean_cost), sum(IF(mean_cost IS NULL, 0, delivered)))"
    carriers = keyed_lanes.groupBy("key").agg(
        *named_columns(
            carrier="max(struct(delivered, carrier)).carrier", carrier_cost=mean_cost
        )
    )
    lane_totals = keyed_lanes.groupBy("key", "warehouse_id").agg(
        *named_columns(
            delivered="sum(delivered)", late="sum(late)", mean_cost=mean_cost
        )
    )
    return materialize(lane_totals.join(carriers, "key").drop("key"))


def _with_contracts(lanes: DataFrame, contracts: DataFrame | None) -> DataFrame:
    """Add the ``terms`` of each lane's latest contract and override ``cost`` with its price."""
    if contracts is None:
        return lanes.selectExpr(
            "*", "struct(0 AS min_share_pct, 100 AS max_share_pct) AS terms"
        )
    latest_contracts = contracts.groupBy(
        "warehouse_id", *named_columns(key=NORMALIZED_CARRIER)
    ).agg(
        *named_columns(
            terms="max(struct(contract_id, price_cents, min_share_pct, max_share_pct))"
        )
    )
    keyed_lanes = lanes.select("*", *named_columns(key=NORMALIZED_CARRIER))
    return keyed_lanes.join(
        latest_contracts, ["warehouse_id", "key"], "left"
    ).selectExpr(
        "* EXCEPT (key, cost)", "coalesce(terms.price_cents / 100, cost) AS cost"
    )


def build_lane_options(
    fulfillment: DataFrame,
    goal: RebalancingGoal,
    limits: Limits = Limits(),
    contracts: DataFrame | None = None,
) -> DataFrame:
    """Return each lane's expected ``late_rate`` and ``cost``, and ``may_give``/``may_take`` bounds.

    Lanes with a late rate above their warehouse's average can only lose volume, and the others can
    only gain it. Lanes with an unknown carrier, warehouse or cost are fixed. ``contracts`` supply
    agreed prices, and no shift takes a lane below its minimum share of warehouse volume or above
    its maximum.
    """
    observed_weight = f"delivered / (delivered + {_PRIOR_DELIVERIES})"
    prior_rate = clamp("expected_late_rate", 0, 1)
    lane_estimates = with_lane_effects(_aggregate_lanes(fulfillment, limits)).select(
        "warehouse_id",
        "carrier",
        "delivered",
        *named_columns(
            late_rate=f"{observed_weight} * late / delivered + (1 - {observed_weight}) * {prior_rate}",
            cost=f"{observed_weight} * coalesce(mean_cost, carrier_cost) + (1 - {observed_weight}) * carrier_cost",
        ),
    )
    is_known = f"'{UNKNOWN}' NOT IN (carrier, warehouse_id) AND cost IS NOT NULL"
    window = "OVER (PARTITION BY warehouse_id)"
    avg_late_rate = f"sum(delivered * late_rate) {window} / sum(delivered) {window}"
    orders_per_pct = f"sum(delivered) {window} / 100"
    max_decrease = f"least({goal.most_cut}D * delivered, delivered - terms.min_share_pct * {orders_per_pct})"
    max_increase = f"least({goal.most_growth}D * delivered, terms.max_share_pct * {orders_per_pct} - delivered)"
    return _with_contracts(lane_estimates, contracts).selectExpr(
        "* EXCEPT (terms)",
        f"IF({is_known} AND late_rate > {avg_late_rate}, greatest({max_decrease}, 0), 0) AS may_give",
        f"IF({is_known} AND late_rate < {avg_late_rate}, greatest({max_increase}, 0), 0) AS may_take",
    )


def _compute_trial_shifts(
    options: DataFrame, angles: Sequence[float], penalty_scale: float
) -> DataFrame:
    """Compute each lane's optimal ``shift`` per ``trial``, with penalty tan(angle) * penalty_scale."""
    angle_literals = ", ".join(f"{float(angle)!r}D" for angle in angles)
    penalized_cost = f"cos(angle) * cost + sin(angle) * {penalty_scale!r}D * late_rate"
    partition_by = "PARTITION BY trial, warehouse_id"
    movable_volume = f"sum(may_give) OVER ({partition_by})"
    preceding_capacity = (
        f"sum(may_give + may_take) OVER ({partition_by} ORDER BY {penalized_cost}, may_take, carrier "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    remaining_volume = (
        f"greatest({movable_volume} - coalesce({preceding_capacity}, 0), 0)"
    )
    allocated_volume = f"least({remaining_volume}, may_give + may_take)"
    trials = options.selectExpr(
        "*", f"posexplode(array({angle_literals})) AS (trial, angle)"
    )
    return trials.select("*", *named_columns(shift=f"{allocated_volume} - may_give"))


def optimize_shifts(options: DataFrame, goal: RebalancingGoal) -> DataFrame:
    """Add the minimum-cost ``shift`` in orders that meets the goal to ``build_lane_options`` output.

    If the lane bounds make the goal infeasible, the shifts maximize the gain within those bounds,
    ``goal_met`` is false and a warning is logged.
    """
    delivered, mean_cost = options.selectExpr(
        "sum(delivered)", "avg(abs(cost))"
    ).first()
    penalty_scale = mean_cost or 1.0

    def compute_on_time_gains(angles: np.ndarray) -> np.ndarray:
        trials = _compute_trial_shifts(options, angles, penalty_scale).groupBy("trial")
        late_avoided = dict(
            trials.agg(*named_columns(avoided="-sum(shift * late_rate)")).collect()
        )
        gains = [
            100 * late_avoided.get(trial, 0) / (delivered or 1)
            for trial in range(len(angles))
        ]
        return np.maximum.accumulate(gains)

    bracket = (-math.pi / 2, math.pi / 2)
    target = None
    optimality_gap = math.inf
    while optimality_gap > _COST_TOLERANCE:
        angles = np.linspace(*bracket, _PRICES_PER_PASS)
        gains = compute_on_time_gains(angles)
        if target is None:
            zero_penalty_gain = gains[_PRICES_PER_PASS // 2]
            target_range = (
                goal.least_points + _MARGIN_POINTS,
                goal.most_points - _MARGIN_POINTS,
            )
            target = min(np.clip(zero_penalty_gain, *target_range), gains[-1])
        upper = int(np.clip(np.searchsorted(gains, target), 1, _PRICES_PER_PASS - 1))
        bracket = angles[upper - 1 : upper + 1]
        bracket_gains = gains[upper - 1 : upper + 1]
        optimality_gap = np.ptp(bracket) * np.ptp(bracket_gains) / 100

    upper_weight = float(np.interp(target, bracket_gains, (0, 1)))
    interpolated_shift = (
        f"sum(shift * IF(trial = 1, {upper_weight!r}D, 1 - {upper_weight!r}D))"
    )
    goal_met = target >= goal.least_points
    if not goal_met:
        _log.warning(
            "The lanes allow only %.2f of %g on-time points", target, goal.least_points
        )
    lanes = _compute_trial_shifts(options, bracket, penalty_scale).groupBy(
        *options.columns
    )
    return lanes.agg(*named_columns(shift=interpolated_shift, goal_met=str(goal_met)))


@keeps_only_its_result
def rebalancing_plan(
    fulfillment: DataFrame,
    goal: RebalancingGoal = RebalancingGoal(),
    limits: Limits = Limits(),
    contracts: DataFrame | None = None,
) -> DataFrame:
    """Return the current and planned volume of each lane, preserving warehouse totals.

    Summing ``on_time_points`` and ``extra_cost`` over all rows gives the plan's total effect.
    ``goal_met`` indicates whether the plan reaches the goal.
    """
    shifts = optimize_shifts(
        materialize(build_lane_options(fulfillment, goal, limits, contracts)), goal
    )
    total_orders = shifts.selectExpr("sum(delivered)").scalar()
    warehouse_orders = "sum(delivered) OVER (PARTITION BY warehouse_id)"
    avg_late_rate = f"sum(delivered * late_rate) OVER (PARTITION BY warehouse_id) / {warehouse_orders}"
    return shifts.withColumn("all_orders", total_orders).select(
        "warehouse_id",
        "carrier",
        *named_columns(
            expected_late_rate="late_rate",
            expected_cost="cost",
            current_orders="delivered",
            planned_orders="delivered + shift",
            current_share=f"delivered / {warehouse_orders}",
            planned_share=f"(delivered + shift) / {warehouse_orders}",
            on_time_points=f"100 * shift * ({avg_late_rate} - late_rate) / all_orders",
            extra_cost="coalesce(shift * cost, 0)",
        ),
        "goal_met",
    )
