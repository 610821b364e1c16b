"""Test the CLI against directories of raw tables."""

from datetime import date

import pytest

from tallyhouse.cli import available_reports, main
from tests.support import collect_tuples, write_raw


def test_list_prints_every_report_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(available_reports())
    assert all(description.endswith(".") for description in descriptions.values())


def test_report_does_not_overwrite_existing_output(spark, messy_dir, tmp_path):
    command = [
        "report",
        "data_health",
        messy_dir,
        "--output",
        f"{tmp_path}/out",
        "--format",
        "csv",
    ]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert (
        "".join(file.read_text() for file in tmp_path.glob("out/*.csv")).count("_rate,")
        == 4
    )


def test_missing_source_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="No CSV source .* for: fact_orders$"):
        main(
            [
                "refresh",
                str(tmp_path),
                f"{tmp_path}/warehouse",
                "--tables",
                "fact_orders",
            ]
        )


@pytest.mark.parametrize(("options", "year"), [([], "2024"), (["--infer-types"], 2024)])
def test_load_uses_declared_or_inferred_schema(spark, tmp_path, options, year):
    (tmp_path / "dim_page.csv").write_text("page_id,year\nPG-1,2024\n")
    warehouse_args = [f"{tmp_path}/warehouse", "--prefix", "loaded_"]
    main(["load", str(tmp_path), *warehouse_args, "--tables", "dim_page", *options])
    assert collect_tuples(spark.table("loaded_raw.dim_page")) == [("PG-1", year)]


def test_each_stage_changes_only_its_own_layer(spark, tmp_path):
    source_file = tmp_path / "dim_customer.csv"
    warehouse_args = [f"{tmp_path}/warehouse", "--prefix", "staged_"]
    load_args = [str(tmp_path), *warehouse_args, "--tables", "dim_customer"]

    def read_silver_customers() -> list[tuple]:
        customers_df = spark.table("staged_silver.dim_customer")
        return collect_tuples(customers_df.selectExpr("customer_id", "date(signup_dt)"))

    source_file.write_text("customer_id,signup_date\n7,5 Mar 2025\n")
    main(["refresh", *load_args, "--infer-types"])
    source_file.write_text("customer_id,signup_date\nTBD,5 Mar 2025\n")
    main(["load", *load_args, "--null-token", "TBD"])
    assert read_silver_customers() == [(7, None)]
    main(["silver", *warehouse_args, "--date-layout", "d MMM yyyy"])
    assert read_silver_customers() == [(None, date(2025, 3, 5))]


def test_batch_and_streaming_jobs_process_new_files_incrementally(spark, tmp_path):
    for table in ("dim_product", "dim_sales_channel"):
        write_raw(tmp_path / f"{table}.parquet", table, [])
    for day, event_type in enumerate(("add_to_cart", "product_view"), start=1):
        event = {
            "event_ts": "2025-01-01",
            "event_type": event_type,
            "load_date": date(2025, 1, day),
        }
        for source_dir in ("fact_web_events", "fact_web_events.parquet"):
            write_raw(
                tmp_path / source_dir / f"{day}.parquet", "fact_web_events", [event]
            )
        main(["update-funnel", str(tmp_path), f"{tmp_path}/loaded"])
        main(["stream", "funnel", str(tmp_path), f"{tmp_path}/streamed"])
    for job in ("loaded", "streamed"):
        funnel_df = spark.read.parquet(f"{tmp_path}/{job}/rows")
        assert collect_tuples(funnel_df, "product_view", "add_to_cart") == [(1, 1)]
