"""Compare reports with their reference SQL on messy data and check their physical plans."""

import re
from importlib.resources import files

import pytest

from tallyhouse.cli import available_reports
from tallyhouse.plans.reports import sql
from tests.support import (
    assert_same_rows,
    query_duckdb,
    get_physical_plan,
    collect_tuples,
    disable_broadcast_joins,
    written_plans,
)

REPORTS = available_reports()
REPORTS_WITH_SQL = [
    name for name in REPORTS if files(sql).joinpath(f"{name}.sql").is_file()
]
RANKING_COLUMNS = {
    "best_campaigns": "roas",
    "late_rate_by_carrier": "late_rate",
    "latest_kpi_days": "date",
    "quality_hotspots": "crash_rate",
    "return_rate_by_channel": "avg_return_rate",
    "revenue_by_product_type": "revenue",
    "top_roas": "roas",
    "top_sales_segments": "revenue",
    "worst_forecast_segments": "avg_mape",
    "worst_shipping_lanes": "late_rate",
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|collect_(list|set)"
)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, messy_dir, name):
    with written_plans() as plans:
        result_df = REPORTS[name](spark, messy_dir)
    rows = collect_tuples(result_df)
    columns, expected = query_duckdb(messy_dir, sql.statement(name))
    assert result_df.columns == columns
    assert rows
    assert_same_rows(rows, expected)
    assert not any(
        map(UNSCALABLE_PLAN_PATTERN.search, [*plans, get_physical_plan(result_df)])
    )
    if name in RANKING_COLUMNS:
        sort_values = [row[columns.index(RANKING_COLUMNS[name])] for row in rows]
        expected_order = sorted(
            (value for value in sort_values if value is not None), reverse=True
        )
        assert sort_values[: len(expected_order)] == expected_order


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_key_audit",
        "funnel_ordered_steps",
        "orphan_rows",
        "pre_claim_telemetry",
        "sales_mix",
    ],
)
def test_salted_joins_match_reference_sql(spark, messy_dir, name):
    with disable_broadcast_joins(spark):
        rows = collect_tuples(REPORTS[name](spark, messy_dir))
    assert_same_rows(rows, query_duckdb(messy_dir, sql.statement(name))[1])


def test_sales_mix_salts_hot_order_id_and_respects_disabled_broadcast(spark, messy_dir):
    with disable_broadcast_joins(spark):
        plan = get_physical_plan(REPORTS["sales_mix"](spark, messy_dir))
    assert "_salt" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("event_type_pivot", "event_id event_ts event_type sales_channel_id"),
        ("data_health", "event_type customer_id order_id"),
        (
            "revenue_by_product_type",
            "product_id units_sold net_unit_price product_type",
        ),
        (
            "shipping_sla",
            "order_id source_row warehouse_id carrier promised_delivery_date actual_delivery_date",
        ),
    ],
)
def test_scans_prune_unused_columns(spark, messy_dir, name, columns):
    read_schemas = re.findall(
        "ReadSchema: struct<(.*)>", get_physical_plan(REPORTS[name](spark, messy_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == set(columns.split())


def test_filters_on_raw_columns_are_pushed_down(spark, messy_dir):
    with written_plans() as plans:
        REPORTS["crash_rate_by_firmware"](spark, messy_dir)
    assert "EqualTo(success_flag,1)" in "".join(plans)


@pytest.mark.parametrize(
    "name",
    ["crash_rate_by_firmware", "last_touch_attribution", "purchase_order_stitching"],
)
def test_as_of_reports_scan_each_fact_table_once_and_split_hot_keys(
    spark, messy_dir, name
):
    with disable_broadcast_joins(spark), written_plans() as plans:
        plans.append(get_physical_plan(REPORTS[name](spark, messy_dir)))
    scanned_tables = re.findall(r"/(fact_\w+)\.parquet", "".join(plans))
    assert len(scanned_tables) == len(set(scanned_tables)) == 2
    key_only_shuffle_pattern = re.compile(
        r"hashpartitioning\((\w+_id_clean#\d+, )+\d+\)"
    )
    assert not any(
        key_only_shuffle_pattern.search(plan) for plan in plans if "/fact_" in plan
    )


@pytest.mark.parametrize(
    "name", ["approx_visitor_reach", "event_type_pivot", "funnel_hotspots"]
)
def test_event_timestamps_are_parsed_once(spark, messy_dir, name):
    assert (
        get_physical_plan(REPORTS[name](spark, messy_dir)).count("as timestamp_ntz)")
        == 1
    )
