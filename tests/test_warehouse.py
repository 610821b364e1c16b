"""Test the warehouse layers from CSV ingestion to views: reruns, recovery, refills and exports."""

from collections.abc import Iterator

import pytest

from tallyhouse.cli import main
from tallyhouse.operators.cleaning import MissingColumnError
from tallyhouse.plans import warehouse_jobs
from tallyhouse.plans.layers import MARTS, Layers
from tallyhouse.plans.reports import sales, storage, web
from tallyhouse.sources.csv import write_csv
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import MANIFEST
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    raw,
    read_raw,
    collect_tuples,
)

# Synthetic CSV extracts for source tables missing from the sample data.
OTHER_SOURCES = {
    "dim_customer": "customer_id,signup_date\n CUS-1 ,3/4/2025\nCUS-2,soon\n",
    "dim_page": "page_id,page_path,page_type\nPG-1,/,home\n",
    "dim_supplier": "supplier_id,sla_days\nMFR-1,10\nMFR-2,\n",
    "dim_warehouse": "warehouse_id,region,type\nDEPOT-1,NA,hub\n",
    "fact_inventory_snapshot": "day,on hand\n2025-01-01,4\n",
    "fact_manufacturing_throughput": "line,units\n",
    "fact_product_reviews": 'stars,text\n5,"loud, ""clear""\nsound"\n',
    "fact_support": "ticket.id\nT-1\n",
}


@pytest.fixture(scope="module")
def sources(spark, messy_dir, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("sources")
    layers = Layers(spark, messy_dir)
    for table in layers.source_tables():
        write_csv(layers.raw(table), f"{source_dir}/{table}.csv")
    for table, csv_text in OTHER_SOURCES.items():
        (source_dir / f"{table}.csv").write_text(csv_text)
    return str(source_dir)


@pytest.fixture(scope="module")
def refreshed(spark, sources) -> Iterator[tuple[Warehouse, list[tuple]]]:
    with Warehouse.temporary(spark) as warehouse:
        yield warehouse, collect_tuples(warehouse_jobs.refresh(warehouse, sources))


@pytest.fixture
def warehouse(spark) -> Iterator[Warehouse]:
    with Warehouse.temporary(spark) as empty_warehouse:
        yield empty_warehouse


def test_refresh_preserves_row_counts(refreshed, messy_dir):
    totals = {row[:2]: row[2:] for row in refreshed[1]}
    assert len(totals) == 2 * len(MANIFEST) + 3
    for table in set(MANIFEST) - set(OTHER_SOURCES):
        source_row_count = len(read_raw(messy_dir, table))
        assert totals["raw", table][0] == totals["silver", table][0] == source_row_count
    assert totals["gold", "order_fulfillment"][0] == totals["raw", "fact_orders"][0]
    assert totals["raw", "dim_supplier"] == totals["silver", "dim_customer"] == (2, 1)
    assert totals["silver", "fact_manufacturing_throughput"] == (0, 0)
    assert collect_tuples(refreshed[0].table("silver", "fact_inventory_snapshot")) == [
        ("2025-01-01", 4)
    ]


def test_refresh_recovers_from_interrupted_write(spark, refreshed, sources):
    warehouse, totals = refreshed
    with pytest.raises(Exception, match="power cut"):
        warehouse.replace(
            "silver", "fact_orders", spark.sql("SELECT int(raise_error('power cut'))")
        )
    assert_same_rows(warehouse_jobs.compute_warehouse_totals(warehouse), totals)
    assert_same_rows(warehouse_jobs.refresh(warehouse, sources), totals)


@pytest.mark.parametrize(
    ("broken", "complaint"),
    [
        ("supplier_id;sla_days\nS;1\n", "dim_supplier lacks .*supplier_id"),
        ("supplier_id,sla_days\nS,1,surplus\n", "MALFORMED"),
    ],
)
def test_failed_load_leaves_tables_unchanged(warehouse, tmp_path, broken, complaint):
    def load_csvs(pages_csv: str, suppliers_csv: str) -> None:
        (tmp_path / "dim_page.csv").write_text(pages_csv)
        (tmp_path / "dim_supplier.csv").write_text(suppliers_csv)
        warehouse_jobs.load_raw(warehouse, str(tmp_path), ["dim_page", "dim_supplier"])

    load_csvs("page_id\ngood\n", "supplier_id\ngood\n")
    with pytest.raises(Exception, match=complaint):
        load_csvs("page_id\nnew\n", broken)
    assert [
        collect_tuples(warehouse.table("raw", t)) for t in warehouse.tables("raw")
    ] == [[("good",)]] * 2


def test_storage_reports_clean_up_namespaces_and_raise_on_missing_table(
    spark, messy_dir, tmp_path
):
    initial_namespaces = spark.catalog.listDatabases()
    assert storage.silver_product(spark, messy_dir).count() > 0
    with pytest.raises(FileNotFoundError, match="dim_campaign"):
        storage.silver_layer_build(spark, str(tmp_path))
    assert spark.catalog.listDatabases() == initial_namespaces


def test_missing_source_or_column_fails_before_writing(spark, sources, warehouse):
    with pytest.raises(FileNotFoundError, match="fact_returns"):
        warehouse_jobs.refresh(warehouse, sources, ["dim_page", "fact_returns"])
    tables = {"dim_page": raw(spark, "dim_page"), "dim_device": raw(spark, "dim_page")}
    with pytest.raises(MissingColumnError, match="dim_device"):
        warehouse_jobs.build_silver(warehouse, tables, tables.get)
    assert not warehouse.holds("raw", "dim_page") and not warehouse.holds(
        "silver", "dim_page"
    )


def test_reports_read_stored_tables_when_available(spark, refreshed, sources):
    report_df = sales.sales_mix(spark, refreshed[0].location)
    assert "regexp_replace" not in get_physical_plan(report_df)
    assert_same_rows(report_df, sales.sales_mix(spark, sources))


def test_views_are_registered_in_catalog_and_reflect_table_updates(spark, refreshed):
    warehouse = refreshed[0]
    warehouse_jobs.publish_marts(warehouse)
    warehouse_jobs.publish_marts(warehouse)
    views_df = spark.sql(f"SHOW VIEWS IN {warehouse.namespace('mart')}").filter(
        "NOT isTemporary"
    )
    assert {name for (name,) in collect_tuples(views_df, "viewName")} == set(MARTS)

    def sum_purchases() -> int | None:
        view = warehouse.name("mart", "funnel_daily")
        return spark.sql(f"SELECT sum(purchase) FROM {view}").first()[0]

    strict_purchases = sum_purchases()
    segments = collect_tuples(web.funnel_by_segment(spark, warehouse.location))
    warehouse_args = [warehouse.location, "--prefix", warehouse.prefix]
    main(["refill-funnel", *warehouse_args])
    assert strict_purchases is not None and sum_purchases() is None
    assert_same_rows(web.funnel_by_segment(spark, warehouse.location), segments)
    main(["gold", *warehouse_args, "--tables", "funnel_daily"])
    assert sum_purchases() == strict_purchases


def test_replace_overwrites_schema_and_refill_preserves_it(spark, warehouse):
    warehouse.replace("gold", "t", make_df(spark, "old string", [("x",)]))
    warehouse.replace(
        "gold", "t", make_df(spark, "a bigint, b string, c int", [(1, "x", 2)])
    )
    refilled_df = warehouse.refill(
        "gold", "t", make_df(spark, "c int, a int", [(3, 4)])
    )
    assert (refilled_df.dtypes[0], collect_tuples(refilled_df)) == (
        ("a", "bigint"),
        [(4, None, 3)],
    )
    with pytest.raises(ValueError, match="old"):
        warehouse.refill("gold", "t", make_df(spark, "old string", []))


def test_export_overwrites_previous_output(spark, tmp_path):
    old_df = spark.sql("SELECT 'gone' AS name, 1.0000BD AS rate").repartition(3)
    new_df = spark.sql(
        "VALUES (' a,\"b\"', 0.0000BD), (NULL, NULL) AS t(name, rate)"
    ).coalesce(1)
    warehouse_jobs.export_marts(spark, {"mart": old_df}, str(tmp_path))
    exported = warehouse_jobs.export_marts(spark, {"mart": new_df}, str(tmp_path))
    assert_same_rows(exported["mart"], new_df)
    (csv_file,) = (tmp_path / "mart").glob("*.csv")
    assert csv_file.read_text() == 'name,rate\n" a,""b""",0.0000\n,\n'


def test_cli_discovers_tables_written_by_another_catalog(spark, refreshed, capsys):
    statement = "SELECT sum(shipments) = (SELECT count(*) FROM other_raw.fact_orders) AS complete "
    statement += "FROM other_mart.shipping_sla"
    main(["publish", refreshed[0].location, "--prefix", "other_", "--sql", statement])
    assert "|true" in capsys.readouterr().out


def test_stored_table_is_under_half_of_default_parquet_size(spark, warehouse, tmp_path):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id", "'EVT-' || lpad(id, 9, '0') AS event_id"
    )
    df.write.parquet(str(tmp_path / "default"))
    assert_same_rows(warehouse.replace("raw", "events", df), df)
    stored_size = Location(spark, warehouse.path("raw", "events")).size()
    assert 2 * stored_size < Location(spark, str(tmp_path / "default")).size()


def test_gzip_source_loads_same_rows_as_uncompressed(
    spark, warehouse, sources, messy_dir, tmp_path
):
    table = "fact_warranty_claims"
    write_csv(
        Layers(spark, messy_dir).raw(table),
        f"{tmp_path}/{table}.csv",
        compression="gzip",
    )
    assert list(tmp_path.glob("*/*.csv.gz"))
    expected = collect_tuples(
        warehouse_jobs.load_raw(warehouse, sources, [table])[table]
    )
    assert_same_rows(
        warehouse_jobs.load_raw(warehouse, str(tmp_path), [table])[table], expected
    )
