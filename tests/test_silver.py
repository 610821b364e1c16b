"""Test silver cleaning rules on synthetic dirty data: flags, optional and required columns."""

import pytest

from tallyhouse.models.silver import RULES, clean_table
from tallyhouse.operators.cleaning import MissingColumnError
from tests.support import make_df, raw, silver, collect_tuples


def test_flags_blank_and_invalid_dates_but_not_nulls(spark):
    dates = ["2025-01-02", " ", "2024-02-30", None]
    customers_df = silver(
        spark, "dim_customer", *({"signup_date": date} for date in dates)
    )
    assert collect_tuples(customers_df, "signup_date", "is_signup_date_bad") == [
        *zip(dates, [0, 1, 1, 0])
    ]


@pytest.mark.parametrize(
    ("table", "column", "flag", "cases"),
    [
        (
            "fact_shipments",
            "order_id",
            "is_order_id_format_bad",
            {"ORD1": 1, "ORD-1": 0, "ord1": 0},
        ),
        (
            "fact_warranty_claims",
            "order_id",
            "is_order_prefix_bad",
            {" OR-1": 1, "ORD-1": 0},
        ),
        (
            "fact_web_events",
            "customer_id",
            "is_customer_id_prefix_bad",
            {"\tCST-1": 1, "cst-1": 0},
        ),
    ],
)
def test_malformed_ids_are_flagged_and_not_repaired(spark, table, column, flag, cases):
    cases = {**cases, None: 0}
    cleaned_df = silver(spark, table, *({column: raw_id} for raw_id in cases))
    expected = [(raw_id and raw_id.strip(), is_bad) for raw_id, is_bad in cases.items()]
    assert collect_tuples(cleaned_df, f"{column}_clean", flag) == expected


def test_missing_optional_columns_are_skipped_or_null_filled(spark):
    orders_df = raw(spark, "fact_orders", {"order_id": "ORD-1"}).drop(
        "return_date", "msrp"
    )
    cleaned_df = clean_table("fact_orders", orders_df)
    assert not {"msrp_num", "is_msrp_bad"} & set(cleaned_df.columns)
    assert dict(cleaned_df.dtypes)["return_dt"] == "timestamp_ntz"
    assert collect_tuples(cleaned_df, "order_id_clean", "return_dt") == [
        ("ORD-1", None)
    ]


def test_missing_required_column_raises_with_column_name(spark):
    with pytest.raises(MissingColumnError, match="fact_shipments.*ship_date"):
        clean_table("fact_shipments", raw(spark, "fact_shipments").drop("ship_date"))


def test_table_without_rules_is_returned_unchanged(spark):
    tickets_df = make_df(spark, "`ticket no.` int, tags array<string>", [(1, ["a"])])
    assert clean_table("fact_support", tickets_df) is tickets_df


def test_cleaning_accepts_non_string_and_unknown_columns(spark):
    schema = "device_id int, telemetry_ts string, temp_c double, `rssi.db` int"
    telemetry_df = make_df(
        spark, schema, [(7, None, 30.5, -60), (8, None, float("nan"), None)]
    )
    cleaned_df = clean_table("fact_device_telemetry", telemetry_df)
    assert collect_tuples(cleaned_df, "device_id_clean", "temp_c_num") == [
        ("7", 30.5),
        ("8", None),
    ]


@pytest.mark.parametrize("table", RULES)
def test_repeated_cleaning_preserves_schema(spark, table):
    cleaned_df = silver(spark, table)
    assert clean_table(table, cleaned_df).dtypes == cleaned_df.dtypes
