"""Control totals computed from stored tables, used to reconcile a run with its input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import identifier, literal, named_columns
from tallyhouse.models.silver import RULES
from tallyhouse.operators.cleaning import get_flag_columns
from tallyhouse.operators.profile import (
    profile_columns,
    null_count_sql,
    summarize_tables,
    aggregate_to_rows,
    union_all,
)
from tallyhouse.sources.inference import ColumnTypeStats, InferredTable

Tables = Mapping[str, DataFrame]

# Each gold table's date column and the column that is summed as its control total.
_GOLD_CONTROLS = {
    "order_fulfillment": ("order_dt", "is_late"),
    "funnel_daily": ("event_date", "product_view"),
    "device_health_daily": ("telemetry_date", "rows"),
}
# Each mart's rate column that is summed as the control total for its export.
_MART_RATES = {
    "kpi_daily": "on_time_rate",
    "shipping_sla": "late_rate",
    "sales_mix": "late_rate",
    "marketing_performance": "roas",
    "funnel_daily": "pv_to_atc_rate",
    "product_quality": "crash_rate",
    "forecast_accuracy": "mape",
    "data_health": "value",
}


def _compute_totals(df: DataFrame, **aggregates: str) -> DataFrame:
    return df.select(*named_columns(row_count="count(*)", **aggregates))


def profile_raw_columns(tables: Tables) -> DataFrame:
    """Return row, null and character counts per table and column."""
    return summarize_tables(tables, lambda _, df: profile_columns(df))


def summarize_inferred_types(
    spark: SparkSession, tables: Mapping[str, InferredTable]
) -> DataFrame:
    """Return each column's inferred type and the value counts used to infer it."""
    rows = (
        f"({literal(table)}, {literal(stats.column_name)}, {stats.non_null_values}L, "
        f"{stats.number_values}L, {stats.integer_values}L, {literal(stats.inferred_type)})"
        for table, inferred in tables.items()
        for stats in inferred.evidence
    )
    columns = ", ".join(("table_name", *ColumnTypeStats._fields, "inferred_type"))
    return spark.sql(f"VALUES {', '.join(rows)} AS evidence({columns})")


def count_silver_flags(tables: Tables) -> DataFrame:
    """Count flagged rows per table and quality flag, using ``none`` for tables without flags."""

    def count_flags(_: str, df: DataFrame) -> DataFrame:
        count_exprs = {
            name: f"count_if({identifier(name)} = 1)" for name in get_flag_columns(df)
        }
        return aggregate_to_rows(
            df,
            [
                {
                    "flag_name": literal(name),
                    "row_count": "count(*)",
                    "flagged_rows": count_sql,
                }
                for name, count_sql in (count_exprs or {"none": "0L"}).items()
            ],
        )

    return summarize_tables(tables, count_flags)


def profile_derived_columns(raw: Tables, silver: Tables) -> DataFrame:
    """Return row and non-null counts for each column added during cleaning."""

    def count_non_nulls(table: str, df: DataFrame) -> DataFrame:
        return profile_columns(df.drop(*raw[table].columns)).selectExpr(
            "column_name", "row_count", "row_count - null_count AS non_null_count"
        )

    return summarize_tables(silver, count_non_nulls)


def profile_source_columns(silver: Tables) -> DataFrame:
    """Return each source column's stored type and null count, for validating a new source.

    Date columns also report the number of parsed dates and the sum of their days since the epoch,
    a checksum that changes if day and month are swapped.
    """

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        rules = RULES.get(table, ())
        timestamp_columns = {
            rule.source: rule.target for rule in rules if rule.target.endswith("_dt")
        }

        def build_summary(name: str, dtype: str) -> dict[str, str]:
            epoch_day = (
                f"unix_date(date({timestamp_columns[name]}))"
                if name in timestamp_columns
                else None
            )
            return {
                "column_name": literal(name),
                "stored_type": literal(dtype),
                "row_count": "count(*)",
                "null_count": f"count_if({identifier(name)} IS NULL)",
                "dated_rows": f"count({epoch_day})" if epoch_day else "bigint(NULL)",
                "day_total": (
                    f"coalesce(sum({epoch_day}), 0)" if epoch_day else "bigint(NULL)"
                ),
            }

        source_df = df.drop(*(rule.target for rule in rules)) if rules else df
        return aggregate_to_rows(
            df, [build_summary(*column) for column in source_df.dtypes]
        )

    return summarize_tables(silver, profile_table)


def compute_gold_totals(tables: Tables) -> DataFrame:
    """Return the row count, null date count and control total for each gold table."""

    def summarize(table: str, df: DataFrame) -> DataFrame:
        date_column, control_column = _GOLD_CONTROLS[table]
        return _compute_totals(
            df,
            undated_rows=f"count_if({date_column} IS NULL)",
            control_total=f"coalesce(sum({control_column}), 0)",
        )

    return summarize_tables(tables, summarize)


def compute_refresh_totals(raw: Tables, silver: Tables, gold: Tables) -> DataFrame:
    """Return each table's row count and control total: nulls in raw, flagged rows in silver."""

    def count_flagged_rows(_: str, df: DataFrame) -> DataFrame:
        any_flag = " OR ".join(
            f"{identifier(name)} = 1" for name in get_flag_columns(df)
        )
        return _compute_totals(
            df, control_total=f"count_if({any_flag})" if any_flag else "0L"
        )

    layers = {}
    if raw:
        layers["raw"] = summarize_tables(
            raw, lambda _, df: _compute_totals(df, control_total=null_count_sql(df))
        )
    if silver:
        layers["silver"] = summarize_tables(silver, count_flagged_rows)
    if gold:
        layers["gold"] = compute_gold_totals(gold).drop("undated_rows")
    return union_all(
        df.selectExpr(f"'{name}' AS layer", "*") for name, df in layers.items()
    )


def compute_view_totals(views: Tables) -> DataFrame:
    """Return row, column and null counts for each view."""

    def summarize(_: str, df: DataFrame) -> DataFrame:
        return _compute_totals(
            df, column_count=str(len(df.columns)), null_cells=null_count_sql(df)
        )

    return summarize_tables(views, summarize, "view_name")


def compute_export_totals(exports: Tables) -> DataFrame:
    """Return the row count, null or empty count and sum of the main rate for each exported mart."""

    def summarize(mart: str, df: DataFrame) -> DataFrame:
        return _compute_totals(
            df,
            empty_cells=null_count_sql(df, or_empty=True),
            rate_total=f"coalesce(double(sum({_MART_RATES[mart]})), 0)",
        )

    return summarize_tables(exports, summarize, "mart_name")
