"""Tests for ML models against brute-force references, injected effects and held-out labels."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.learning import demand, risks
from tallyhouse.learning.anomalies import device_anomalies
from tallyhouse.learning.classifier import fit_and_score
from tallyhouse.learning.evaluation import evaluate_classifier
from tallyhouse.learning.lane_effects import (
    ConvergenceError,
    lane_root_cause,
    with_lane_effects,
)
from tallyhouse.learning.rebalancing import (
    RebalancingGoal,
    optimize_shifts,
    build_lane_options,
    rebalancing_plan,
)
from tallyhouse.learning.removal_effects import removal_effects
from tallyhouse.models.delivery import carrier_scorecard
from tallyhouse.models.forecasts import MONTH_START
from tallyhouse.plans.layers import Layers
from tallyhouse.plans.reports import predictions
from tests.support import assert_same_rows, at, make_df, silver, collect_tuples

CUTOFF = date(2026, 7, 1)


@pytest.fixture(scope="module")
def layers(spark, sample_dir) -> Layers:
    return Layers(spark, sample_dir)


def replace_unless(df, condition: str, column: str, value: str):
    return df.withColumn(column, F.expr(f"IF({condition}, {column}, {value})"))


def assert_accurate_without_leakage(
    baseline, masked, probability_column: str, min_auc: float
) -> None:
    """Assert that the model reaches `min_auc` and that masking held-out data changes no scores."""
    scores = [
        sorted(p for (p,) in collect_tuples(run.rows, probability_column))
        for run in (baseline, masked)
    ]
    assert baseline.quality["auc"] >= min_auc and baseline.quality["converged"]
    assert 0 < scores[0][0] and scores[0][-1] < 1
    assert scores[1] == pytest.approx(scores[0], abs=1e-7)


def test_late_delivery_model_is_accurate_without_leakage(layers):
    shipments = layers.table("fact_shipments")
    masked_shipments = replace_unless(
        shipments, f"actual_dt < '{CUTOFF}'", "actual_dt", "NULL"
    )
    runs = (
        risks.predict_late_delivery(df, CUTOFF) for df in (shipments, masked_shipments)
    )
    assert_accurate_without_leakage(*runs, "late_probability", 0.68)


def test_return_risk_model_is_accurate_without_leakage(layers):
    order_lines, products = layers.tables("order_fulfillment", "dim_product")
    masked_lines = replace_unless(
        order_lines, f"order_dt < '{CUTOFF}'", "return_flag", "1"
    )
    runs = (
        risks.predict_return_risk(df, products, CUTOFF)
        for df in (order_lines, masked_lines)
    )
    assert_accurate_without_leakage(*runs, "return_probability", 0.65)


def test_warranty_claim_model_is_accurate_without_leakage(layers):
    telemetry, claims = layers.tables("fact_device_telemetry", "fact_warranty_claims")
    pre_cutoff = (
        telemetry.where(f"telemetry_ts_dt < '{CUTOFF}'"),
        claims.where(f"claim_dt < '{CUTOFF}'"),
    )
    dimensions = layers.tables("dim_device", "dim_product")
    runs = (
        risks.predict_warranty_claim(*facts, *dimensions, CUTOFF)
        for facts in ((telemetry, claims), pre_cutoff)
    )
    assert_accurate_without_leakage(*runs, "claim_probability", 0.65)


def test_demand_model_beats_planner_forecast_without_leakage(layers):
    forecasts = layers.table("fact_demand_forecast_vs_actual")
    masked_forecasts = replace_unless(
        forecasts, f"{MONTH_START} < '{CUTOFF}'", "actual_units", "'1'"
    )
    baseline, masked = (
        demand.predict_demand(df, CUTOFF) for df in (forecasts, masked_forecasts)
    )
    assert baseline.quality["model_mape"] < 0.7 * baseline.quality["planner_mape"]
    assert_same_rows(baseline.rows.drop("actual"), masked.rows.drop("actual"))


def test_demand_without_history_falls_back_to_forecast_clipped_at_zero(spark):
    rows = ({"month": "2026/08", "forecast_units": units} for units in (40, -3, None))
    result = demand.predict_demand(
        silver(spark, "fact_demand_forecast_vs_actual", *rows), CUTOFF
    )
    assert sorted(collect_tuples(result.rows, "predicted_units")) == [(0.0,), (40.0,)]


@pytest.mark.parametrize(
    "outcomes", [[], [0, 0], [0, 1]], ids=["no rows", "one class", "both"]
)
def test_classifier_scores_unseen_categories_and_null_features(spark, outcomes):
    schema = "kind string, size double, outcome int"
    train_df = make_df(
        spark, schema, [(f"k{outcome}", 1.0, outcome) for outcome in outcomes]
    )
    test_df = make_df(spark, schema, [("unseen", 2.0, 1), (None, None, None)])
    scored = fit_and_score(
        train_df, test_df, {"k": "kind", "s": "size"}, "outcome", "p", ["outcome"]
    )
    assert all(0 < p < 1 for (p,) in collect_tuples(scored.rows, "p"))
    assert (scored.quality["rows"], scored.quality["auc"]) == (1, None)


def test_auc_matches_pairwise_concordance(spark):
    rng = random.Random(2)
    rows = [
        (int(rng.random() < p), p) for p in rng.choices([0.1, 0.35, 0.5, 0.9], k=200)
    ]
    concordance = [
        (p > q) + (p == q) / 2 for y_p, p in rows if y_p for y_q, q in rows if not y_q
    ]
    metrics = evaluate_classifier(
        make_df(spark, "y int, p double", [*rows, (None, 1.0)]), "y", "p"
    )
    assert metrics["auc"] == pytest.approx(np.mean(concordance))


def test_auc_is_exact_for_very_small_probabilities(spark):
    rows = [(0, 0.0), (0, 1e-9), (1, 1.001e-9), (0, 1.002e-9), (1, 3e-7)]
    assert (
        evaluate_classifier(make_df(spark, "y int, p double", rows), "y", "p")["auc"]
        == 5 / 6
    )


def test_fit_reports_non_convergence_at_iteration_limit(spark):
    df = make_df(
        spark, "x double, y int", [(float(x), int(x % 7 < x / 9)) for x in range(60)]
    )
    assert not fit_and_score(df, df, {"x": "x"}, "y", "p", ["y"], 1).quality[
        "converged"
    ]


def test_report_writes_metrics_to_stderr_without_logging_config(
    spark, sample_dir, capsys
):
    predictions.demand_forecast_correction(spark, sample_dir)
    assert "model_mape" in capsys.readouterr().err


def test_lane_effects_raise_on_non_convergence(spark):
    lanes = [("A", "1", 7, 2), ("A", "2", 11, 9), ("B", "1", 13, 1), ("B", "2", 3, 2)]
    schema = "carrier string, warehouse_id string, delivered long, late long"
    with pytest.raises(ConvergenceError):
        with_lane_effects(make_df(spark, schema, lanes).coalesce(1), tolerance=1e-100)


def test_lane_effects_match_constrained_least_squares(spark):
    rng = random.Random(4)
    components = [["A1", "A2", "B2", "B3", "C1", "C3"], ["D4", "D5", "E5"], ["F6"]]
    rows = [
        (*lane, int(rng.random() < 0.4))
        for lane in itertools.chain(*components)
        for _ in range(rng.randint(1, 40))
    ]
    levels = sorted({level for row in rows for level in row[:2]})
    design = np.array([[level in row[:2] for level in levels] for row in rows], float)
    centering_constraints = [
        design.sum(axis=0) * [any(level == lane[1] for lane in c) for level in levels]
        for c in components
    ]
    targets = [row[2] for row in rows] + [0] * len(components)
    solution, *_ = np.linalg.lstsq(np.vstack([design, *centering_constraints]), targets)
    effects = dict(zip(levels, solution.tolist()))

    schema = "carrier string, warehouse_id string, is_late int, days_late int"
    fulfillment = make_df(
        spark, schema, [*((*row, 0) for row in rows), ("G", "7", 0, None)]
    )
    assert_same_rows(
        lane_root_cause(fulfillment).drop("delivered", "late_rate"),
        [
            (c, w, effects[c], effects[w], effects[c] + effects[w])
            for c, w in itertools.chain(*components)
        ],
    )


def reference_conversion_probability(
    paths: list[list[str]], removed_state: str | None
) -> float:
    transitions = Counter(pair for path in paths for pair in itertools.pairwise(path))
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    probabilities = defaultdict(float, won=1.0)
    for _ in range(500):
        for state in outgoing_counts.keys() - {removed_state}:
            weighted_sum = sum(
                count * probabilities[dst]
                for (src, dst), count in transitions.items()
                if src == state
            )
            probabilities[state] = weighted_sum / outgoing_counts[state]
    return probabilities["start"]


@pytest.mark.parametrize("tile_size", [1_024, 2, 1])
def test_removal_effects_match_markov_chain_reference(spark, tile_size):
    journeys = ["abw", "ab", "bacw", "aaaw", "cw", "c", "bc", "dw", "e", "baw"]
    events = [
        {"customer_id": "no touch", "event_ts": str(at()), "event_type": "purchase"}
    ]
    for customer, journey in enumerate(journeys):
        for step, name in enumerate(journey + "z" * journey.endswith("w")):
            event = {"event_type": "purchase"} if name == "w" else {"campaign_id": name}
            event |= {
                "customer_id": str(customer),
                "event_ts": str(at(hours=15 * step)),
            }
            events += [event, event]
    paths = [
        ["start", *j.rstrip("w"), "won" if j.endswith("w") else "lost"]
        for j in journeys
    ]
    effects = {
        c: 1
        - reference_conversion_probability(paths, c)
        / reference_conversion_probability(paths, None)
        for c in "abcde"
    }
    conversions = sum(path[-1] == "won" for path in paths)
    assert_same_rows(
        removal_effects(silver(spark, "fact_web_events", *events), tile_size),
        [
            (
                c,
                sum(c in path for path in paths),
                effect,
                conversions * effect / sum(effects.values()),
            )
            for c, effect in effects.items()
        ],
    )


def test_removal_effects_handle_paths_with_thousands_of_touchpoints(spark):
    steps = [{"campaign_id": name} for name in "A" + "BC" * 1_000] + [
        {"event_type": "purchase"}
    ]
    events = [
        step | {"customer_id": "c", "event_ts": str(at(minutes=n))}
        for n, step in enumerate(steps)
    ]
    effects = removal_effects(silver(spark, "fact_web_events", *events))
    assert_same_rows(effects, [(name, 1, 1.0, 1 / 3) for name in "ABC"])


def test_removal_effects_are_null_without_purchases(spark):
    touchpoint = {"customer_id": "c", "campaign_id": "a", "event_ts": "2025-01-01"}
    effects = removal_effects(silver(spark, "fact_web_events", touchpoint))
    assert collect_tuples(effects) == [("a", 1, None, None)]


@pytest.mark.parametrize(
    "least_points", [3.0, 50.0], ids=["within reach", "out of reach"]
)
def test_optimize_shifts_minimizes_cost_for_achieved_gain(spark, least_points):
    lanes = [
        ("1", "bad", 0.5, 10.0, 50.0, 0.0),
        ("1", "fair", 0.3, 11.0, 0.0, 30.0),
        ("1", "best", 0.1, 16.0, 0.0, 50.0),
        ("2", "bad", 0.4, 10.0, 50.0, 0.0),
        ("2", "best", 0.2, 14.0, 0.0, 40.0),
    ]
    schema = "warehouse_id string, carrier string, late_rate double, cost double, "
    options = make_df(spark, schema + "may_give double, may_take double", lanes)
    plan = optimize_shifts(
        options.withColumn("delivered", F.lit(100)), RebalancingGoal(least_points, 60)
    )
    plan_gain, plan_cost = plan.selectExpr(
        "-sum(shift * late_rate) / 5", "sum(shift * cost)"
    ).first()

    candidates = [
        (
            (0.2 * fair_1 + 0.4 * best_1 + 0.2 * best_2) / 5,
            fair_1 + 6 * best_1 + 4 * best_2,
        )
        for fair_1, best_1, best_2 in itertools.product(range(31), range(51), range(41))
        if fair_1 + best_1 <= 50
    ]
    assert plan_gain == pytest.approx(min(least_points, max(candidates)[0]), abs=0.02)
    assert set(collect_tuples(plan, "goal_met")) == {
        (least_points <= max(candidates)[0],)
    }
    assert (
        plan_cost
        <= min(cost for gain, cost in candidates if gain >= plan_gain - 1e-9) + 1e-6
    )


def test_lane_options_use_price_and_limits_from_latest_contract(spark):
    rows = [
        (carrier, "W", int(carrier == "Slow"), 0, 9.0)
        for carrier in ("Slow", "Fast", "Free")
    ]
    schema = "carrier string, warehouse_id string, is_late int, days_late int, "
    contracts = make_df(
        spark,
        "contract_id long, carrier string, warehouse_id string, price_cents long, "
        "min_share_pct int, max_share_pct int",
        [
            (1, "Slow", "W", 1, 0, 9),
            (2, "SLOW", "W", 450, 30, 90),
            (3, "Fast", "W", None, 0, 40),
        ],
    )
    fulfillment = make_df(spark, schema + "shipping_cost_num double", rows * 100)
    options = build_lane_options(fulfillment, RebalancingGoal(), contracts=contracts)
    assert_same_rows(
        options.select("carrier", "cost", "may_give", "may_take"),
        [("Slow", 4.5, 10.0, 0.0), ("Fast", 9.0, 0.0, 20.0), ("Free", 9.0, 0.0, 50.0)],
    )


def test_rebalancing_plan_meets_goal_within_constraints(layers):
    plan = rebalancing_plan(layers.table("order_fulfillment")).toPandas()
    volumes = plan.groupby("warehouse_id")[["current_orders", "planned_orders"]].sum()
    assert 3 <= plan.on_time_points.sum() <= 5
    assert np.allclose(volumes.current_orders, volumes.planned_orders)
    assert (plan.planned_orders / plan.current_orders).round(9).between(0.5, 1.5).all()


def test_rebalancing_plan_improves_on_time_rate_on_holdout(layers):
    order_lines = layers.table("order_fulfillment")
    plan = rebalancing_plan(order_lines.where(f"promised_dt < '{CUTOFF}'")).toPandas()
    holdout = carrier_scorecard(
        order_lines.where(f"promised_dt >= '{CUTOFF}'")
    ).toPandas()
    rates = plan.carrier.map(holdout.set_index("carrier").late_rate).fillna(
        plan.expected_late_rate
    )
    late_orders_avoided = ((plan.current_orders - plan.planned_orders) * rates).sum()
    assert 100 * late_orders_avoided / plan.current_orders.sum() >= 2


def test_detects_injected_anomalies_without_flagging_high_volume_device(spark):
    rng = np.random.default_rng(6)
    readings = [
        {
            "device_id": f"d{device}",
            "telemetry_ts": f"2025-01-{day:02}",
            "crash_flag": int(rng.random() < (0.6 if device == 1 else 0.04)),
            "bt_disconnects": int(rng.poisson(3 if day == 9 else 1)),
            "temp_c": f"{rng.normal(30 + 15 * (device % 2) + 12 * (device == 2), 2):.1f}",
        }
        for device in range(60)
        for day in range(1, 29)
        for _ in range(100 if device == 3 else 3)
    ]
    readings.append({"device_id": "d4", "telemetry_ts": "2025-01-01", "temp_c": "127"})
    for reading in readings:
        if reading["device_id"] == "d5":
            reading["temp_c"] = "110"
        if reading["device_id"] == "d6":
            reading["bt_disconnects"] = -1
    devices = ({"device_id": f"d{n}", "product_id": f"p{n % 2}"} for n in range(60))
    products = ({"product_id": f"p{n}", "product_type": f"t{n}"} for n in (0, 1))
    anomalies = device_anomalies(
        silver(spark, "fact_device_telemetry", *readings),
        silver(spark, "dim_device", *devices),
        silver(spark, "dim_product", *products),
    ).where("scope != 'device_day'")
    assert set(
        collect_tuples(anomalies, "device_id_clean", "telemetry_date", "signal")
    ) == {
        ("d1", None, "crashes"),
        ("d2", None, "temperature"),
        ("d5", None, "implausible_temperature"),
        ("d6", None, "impossible_counts"),
        (None, date(2025, 1, 9), "disconnects"),
    }
