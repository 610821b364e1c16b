"""CLI entry point: ``python -m tallyhouse <command>``, or ``spark-submit`` of ``__main__.py``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import MissingColumnError
from tallyhouse.plans import controls, reports, warehouse_jobs
from tallyhouse.plans.incremental import (
    ChangedLoadError,
    IncrementalFulfillment,
    IncrementalFunnel,
)
from tallyhouse.plans.layers import GOLD_MODELS, MARTS, Layers
from tallyhouse.runtime import scratch_scope
from tallyhouse.sources.csv import NULL_TOKENS, write_csv
from tallyhouse.sources.schemas import MANIFEST
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.devices import CrashBursts, DeviceHealth
from tallyhouse.streaming.job import read_feed
from tallyhouse.streaming.orders import LateOrders
from tallyhouse.streaming.web import DailyFunnel, EventIngest, TrackingGaps

Report = Callable[[SparkSession, str], DataFrame]

# Stream name -> (job class, streaming input tables, static input tables).
_STREAMING_JOBS = {
    "web-events": (EventIngest, ["fact_web_events"], []),
    "funnel": (DailyFunnel, ["fact_web_events"], ["dim_product", "dim_sales_channel"]),
    "tracking-gaps": (TrackingGaps, ["fact_web_events"], []),
    "device-health": (
        DeviceHealth,
        ["fact_device_telemetry"],
        ["dim_device", "dim_product"],
    ),
    "crash-bursts": (CrashBursts, ["fact_device_telemetry"], []),
    "late-orders": (LateOrders, ["fact_orders", "fact_shipments"], []),
}


def available_reports() -> dict[str, Report]:
    """Return the public functions of the ``plans.reports`` modules, keyed by name."""
    reports_by_name = {}
    for entry in pkgutil.iter_modules(reports.__path__, f"{reports.__name__}."):
        if not entry.ispkg:
            for name, report in inspect.getmembers(
                import_module(entry.name), inspect.isfunction
            ):
                if report.__module__ == entry.name and not name.startswith("_"):
                    reports_by_name[name] = report
    return dict(sorted(reports_by_name.items()))


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _common_job_args(spark: SparkSession, args: argparse.Namespace) -> tuple:
    """Return the leading positional arguments shared by all load jobs."""
    return (
        _warehouse(spark, args),
        args.sources,
        args.tables,
        (*NULL_TOKENS, *args.null_token),
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV sources into the raw layer only, and profile their columns."""
    job_args = _common_job_args(spark, args)
    if args.infer_types:
        return controls.summarize_inferred_types(
            spark, warehouse_jobs.load_inferred(*job_args)
        )
    return controls.profile_raw_columns(warehouse_jobs.load_raw(*job_args, args.strict))


def _silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a warehouse's raw tables into its silver layer, and count the flagged rows."""
    warehouse = _warehouse(spark, args)
    tables = args.tables or warehouse.tables("raw") or MANIFEST
    silver_tables = warehouse_jobs.build_silver(
        warehouse, tables, date_layouts=args.date_layout
    )
    return controls.count_silver_flags(silver_tables)


def _gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a warehouse's gold tables from its silver layer."""
    return controls.compute_gold_totals(
        warehouse_jobs.build_gold(_warehouse(spark, args), args.tables)
    )


def _refill_funnel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill a warehouse's gold funnel with plain event counts."""
    return warehouse_jobs.rebuild_funnel_with_event_counts(_warehouse(spark, args))


def _totals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the control totals of all tables in a warehouse."""
    return warehouse_jobs.compute_warehouse_totals(_warehouse(spark, args))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the raw, silver and gold layers from CSV sources."""
    options = (args.strict, args.infer_types, args.date_layout)
    return warehouse_jobs.refresh(*_common_job_args(spark, args), *options)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the mart views and check them, or run a SQL statement over them."""
    warehouse = _warehouse(spark, args)
    warehouse.attach_stored_tables()
    views = warehouse_jobs.publish_marts(warehouse, args.marts)
    return spark.sql(args.sql) if args.sql else controls.compute_view_totals(views)


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export marts as CSV and reconcile the files."""
    layers = Layers(spark, args.data)
    marts = {name: layers.mart(name) for name in args.marts}
    return controls.compute_export_totals(
        warehouse_jobs.export_marts(spark, marts, args.folder)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named report. It changes nothing in the data folder."""
    return available_reports()[args.name](spark, args.data)


def _update_fulfillment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply pending loads to an incremental order fulfillment table."""
    table = IncrementalFulfillment(spark, args.folder)
    sources = Layers(spark, args.data).tables(*GOLD_MODELS["order_fulfillment"].inputs)
    table.catch_up(*sources, checksums=not args.counts_only)
    return table.read()


def _update_funnel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite the days affected by pending loads in an incremental funnel table."""
    events, *dimensions = Layers(spark, args.data).tables(
        *GOLD_MODELS["funnel_daily"].inputs
    )
    table = IncrementalFunnel(spark, args.folder, *dimensions)
    table.catch_up(events, checksums=not args.counts_only)
    return table.read()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the Parquet files that arrive in <feeds>/<table>."""
    job_class, feed_names, static_names = _STREAMING_JOBS[args.name]
    feeds = [
        read_feed(spark, f"{args.feeds}/{t}", t, args.files_per_batch)
        for t in feed_names
    ]
    static_tables = Layers(spark, args.data or args.feeds).tables(*static_names)
    job = job_class(spark, args.folder, *static_tables, every=args.every)
    job.start(*feeds).awaitTermination()
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Commerce and operations analytics."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="List the named reports.").set_defaults(run=None)
    path_help = {
        "sources": "folder with one <table>.csv file or folder per table",
        "warehouse": "location of the warehouse",
        "data": "a warehouse location, or a folder of raw tables",
        "feeds": "folder with one subfolder of arriving files per table",
        "folder": "where the job keeps its files",
    }

    def add_command(
        name: str, handler: Callable, *paths: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        if names:
            sub.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for path in paths:
            sub.add_argument(path, help=path_help[path])
        sub.add_argument(
            "--show", type=int, default=50, help="rows to print (default 50)"
        )
        sub.add_argument(
            "--output", help="new folder to write the whole result to instead"
        )
        sub.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        return sub

    load = add_command("load", _load, "sources", "warehouse")
    refresh = add_command("refresh", _refresh, "sources", "warehouse")
    for sub in (load, refresh):
        sub.add_argument(
            "--tables", nargs="+", default=MANIFEST, help="the sources to expect"
        )
        sub.add_argument(
            "--null-token", action="append", default=[], help="also load as null"
        )
        sub.add_argument(
            "--infer-types", action="store_true", help="ignore the declared types"
        )
        sub.add_argument(
            "--strict", action="store_true", help="fail on a value of the wrong type"
        )
    silver = add_command("silver", _silver, "warehouse")
    silver.add_argument("--tables", nargs="+", help="default: all raw tables")
    for sub in (refresh, silver):
        sub.add_argument(
            "--date-layout", action="append", default=[], help='e.g. "d MMM yyyy"'
        )
    gold = add_command("gold", _gold, "warehouse")
    gold.add_argument(
        "--tables", nargs="+", choices=GOLD_MODELS, default=list(GOLD_MODELS)
    )
    backfill = add_command("refill-funnel", _refill_funnel, "warehouse")
    totals = add_command("totals", _totals, "warehouse")
    publish = add_command("publish", _publish, "warehouse")
    publish.add_argument("--marts", nargs="+", choices=MARTS, default=list(MARTS))
    publish.add_argument("--sql", help="statement to run once the views exist")
    for sub in (load, refresh, silver, gold, backfill, totals, publish):
        sub.add_argument(
            "--prefix", default="", help="prefix of the catalog namespaces"
        )
    export = add_command("export", _export, "data", "folder")
    export.add_argument(
        "--marts", nargs="+", choices=MARTS, default=warehouse_jobs.EXPORTED_MARTS
    )
    add_command("report", _report, "data", names=list(available_reports()))
    for name, handler in (
        ("fulfillment", _update_fulfillment),
        ("funnel", _update_funnel),
    ):
        update = add_command(f"update-{name}", handler, "data", "folder")
        update.add_argument(
            "--counts-only", action="store_true", help="no checksums of old loads"
        )
    stream = add_command(
        "stream", _stream, "feeds", "folder", names=list(_STREAMING_JOBS)
    )
    stream.add_argument("--data", help=f"for the static tables: {path_help['data']}")
    stream.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, report in available_reports().items():
            print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tallyhouse").getOrCreate()
    with scratch_scope(spark):
        try:
            result = args.run(spark, args)
        except (ChangedLoadError, FileNotFoundError, MissingColumnError) as exc:
            raise SystemExit(f"tallyhouse: {exc}") from None
        if args.output is None:
            result.show(args.show, truncate=False)
        elif args.format == "csv":
            write_csv(result, args.output, mode="errorifexists")
        else:
            result.write.parquet(args.output)
