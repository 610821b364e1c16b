"""Tests for CSV sources: round trips, null tokens, declared and inferred schemas, and row order."""

import random

import pytest
from pyspark.errors import PySparkException

from tallyhouse.models.fulfillment import shipment_rollup
from tallyhouse.models.silver import clean_table
from tallyhouse.runtime import session_settings
from tallyhouse.sources.csv import (
    NULL_TOKENS,
    locate_sources,
    read_csv,
    read_source,
    write_csv,
)
from tallyhouse.sources.inference import read_inferred_source
from tests.support import assert_same_rows, make_df, collect_tuples, written_plans

SHIPMENT_HEADER = (
    "order_id,carrier,ship_date,promised_delivery_date,actual_delivery_date\n"
)


@pytest.fixture(params=[1 << 27, 1_000], ids=["one task per file", "split files"])
def any_split_size(spark, request):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield request.param


@pytest.fixture
def csv_file(tmp_path):
    def write(text: str) -> str:
        (tmp_path / "source.csv").write_bytes(text.encode())
        return str(tmp_path / "source.csv")

    return write


def test_round_trip_preserves_arbitrary_text(spark, tmp_path, any_split_size):
    # Generate text from characters that commonly break CSV writers and readers.
    rng, tokens = random.Random(3), [*"a ,\"\\\n\t#é🔇'", '""', "\r", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3_000)]
    rows = [*zip(texts, reversed(texts)), (None, None), ("x" * 50_000, None)]
    write_csv(make_df(spark, "a string, b string", rows), str(tmp_path / "out"))
    df = read_csv(spark, str(tmp_path / "out"))
    assert_same_rows(df, rows)
    assert df.rdd.getNumPartitions() >= 80_000 / any_split_size


@pytest.mark.parametrize("split_bytes", [1 << 27, 9])
def test_handles_crlf_and_byte_order_mark(spark, csv_file, split_bytes):
    path = csv_file('\ufeff"id","note"\r\n1,plain\r\n2,"two\nlines"\r\n3,\r\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_csv(spark, path)
    assert df.columns == ["id", "note"]
    assert sorted(collect_tuples(df)) == [
        ("1", "plain"),
        ("2", "two\nlines"),
        ("3", None),
    ]


def test_unescaped_quotes_do_not_merge_rows(spark, csv_file, any_split_size):
    df = read_csv(spark, csv_file("id,name\n" + '1,12" speaker\n' * 200))
    assert collect_tuples(df) == [("1", '12" speaker')] * 200


def test_null_tokens_match_exactly_and_preserve_na_region(spark, csv_file):
    non_nulls = ["NA", " null", "NONE"]
    path = csv_file(
        "warehouse_id,region\n"
        + "".join(f"W,{text}\n" for text in [*non_nulls, *NULL_TOKENS])
    )
    regions = collect_tuples(read_source(spark, path, "dim_warehouse"), "region")
    assert regions == [(text,) for text in non_nulls + [None] * len(NULL_TOKENS)]
    assert (
        read_source(spark, path, "dim_warehouse", [*NULL_TOKENS, "NA"]).first().region
        is None
    )


def test_declared_types_apply_by_column_name(spark, csv_file):
    path = csv_file("extra,sla_days,supplier_id\n01,10.0,007\nx,NaN,S\n")
    suppliers = read_source(spark, path, "dim_supplier")
    assert collect_tuples(suppliers) == [("01", 10, "007"), ("x", None, "S")]


def test_type_mismatch_becomes_null_or_raises_in_strict_mode(spark, csv_file):
    path = csv_file("supplier_id,sla_days\nS,10.5\n")
    assert collect_tuples(read_source(spark, path, "dim_supplier")) == [("S", None)]
    suppliers = read_source(spark, path, "dim_supplier", strict=True)
    with pytest.raises(PySparkException, match=r"dim_supplier\.sla_days .* 10\.5"):
        suppliers.collect()


def test_extra_fields_raise_malformed_record_error(spark, csv_file, any_split_size):
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, csv_file("id,price\n" + "A,1\n" * 500 + "A,1,200\n")).collect()


def test_error_lists_all_missing_sources(spark, tmp_path):
    (tmp_path / "dim_page.csv").write_text("page_id\n")
    with pytest.raises(FileNotFoundError, match="for: fact_orders, fact_support"):
        locate_sources(
            spark, str(tmp_path), ["dim_page", "fact_orders", "fact_support"]
        )


def test_shipments_without_position_column_preserve_file_order(
    spark, csv_file, any_split_size
):
    lines = (f'ORD-{i % 3},C{i},,,"{"\n" * (i % 2)}"\n' for i in range(900))
    shipments = read_source(
        spark, csv_file(SHIPMENT_HEADER + "".join(lines)), "fact_shipments"
    )
    rollup = shipment_rollup(clean_table("fact_shipments", shipments.repartition(5)))
    assert sorted(collect_tuples(rollup, "carrier")) == [
        ("C897",),
        ("C898",),
        ("C899",),
    ]


def test_schema_inference_scans_all_rows(spark, csv_file):
    lines = [
        "whole,gappy,real,huge,dirty,month,empty",
        *["1,NULL,2,3,4,2025-09,"] * 2_000,
    ]
    lines.append(f" -7 ,5,2.0,{2**63},four,2025-10,N/A")
    table = read_inferred_source(spark, csv_file("\n".join(lines)), "fact_support")
    assert [column.inferred_type for column in table.evidence] == (
        "integer integer float float text text float".split()
    )
    assert collect_tuples(table.rows)[-1] == (
        -7,
        5,
        2.0,
        2.0**63,
        "four",
        "2025-10",
        None,
    )


def test_schema_inference_preserves_shipment_file_order(spark, csv_file):
    path = csv_file(f"{SHIPMENT_HEADER}9,,,,\n3,,,,\n")
    table = read_inferred_source(spark, path, "fact_shipments")
    assert "source_row" not in [column.column_name for column in table.evidence]
    assert collect_tuples(
        table.rows.orderBy("source_row", ascending=False), "order_id"
    ) == [(3,), (9,)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_file_of_single_line_records_is_split_without_copying(
    spark, csv_file, end
):
    lines = ["id,note", *(f'{i},"a, ""b"""' for i in range(900)), "", ""]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        with written_plans() as plans:
            df = read_csv(spark, csv_file(end.join(lines)), position_column="place")
        assert df.rdd.getNumPartitions() > 10
    assert not any("record#" in plan for plan in plans)
    expected = [(str(i), 'a, "b"') for i in range(900)]
    assert collect_tuples(df.orderBy("place"), "id", "note") == expected


def test_keeps_data_row_identical_to_header(spark, csv_file, any_split_size):
    df = read_csv(spark, csv_file("id,note\n" * 2 + "1,a\n" * 500))
    assert_same_rows(df, [("id", "note")] + [("1", "a")] * 500)
