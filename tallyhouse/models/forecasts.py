"""Demand forecast accuracy metrics. Errors are fractions, not percentages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import exact_sum, round_half_up
from tallyhouse.functions.numbers import parse_number
from tallyhouse.functions.sql import SqlModel, named_columns
from tallyhouse.functions.timestamps import month_start, parse_timestamp

MONTH_START = month_start(parse_timestamp("string(month)"))

_ABS_PERCENTAGE_ERROR = "abs(actual - forecast_units) / actual"


@SqlModel
def with_actual(fact_demand_forecast_vs_actual: str) -> str:
    """Add ``actual``: the parsed ``actual_units`` if it is a positive integer, otherwise null."""
    return f"""
        SELECT * EXCEPT (units), IF(units > 0 AND units = rint(units), units, NULL) AS actual
        FROM (SELECT *, {parse_number("string(actual_units)")} AS units
              FROM {fact_demand_forecast_vs_actual})
    """


@SqlModel
def forecast_accuracy(fact_demand_forecast_vs_actual: str) -> str:
    """Compute MAPE per month label, region and product type, across all forecast versions.

    Month labels are not normalized; see ``normalize_months``. Groups with no valid rows are kept
    with a null error.
    """
    return f"""
        SELECT month, region, product_type,
               {round_half_up(f"try_divide({exact_sum('error')}, count(error))")} AS mape
        FROM (SELECT *, {_ABS_PERCENTAGE_ERROR} AS error FROM ({with_actual.sql(fact_demand_forecast_vs_actual)}))
        GROUP BY ALL
    """


def normalize_months(forecasts: DataFrame) -> DataFrame:
    """Normalize parseable month labels to ``yyyy-MM``, so that ``2025/03`` matches ``2025-03``."""
    return forecasts.withColumn(
        "month", F.expr(f"coalesce(left(string({MONTH_START}), 7), month)")
    )


def worst_segments(accuracy: DataFrame) -> DataFrame:
    """Return the unweighted mean monthly MAPE per region and product type, highest first."""
    return (
        accuracy.groupBy("region", "product_type")
        .agg(*named_columns(avg_mape="avg(double(mape))"))
        .orderBy(F.desc_nulls_last("avg_mape"))
    )


def mape_by_product_type(accuracy: DataFrame) -> DataFrame:
    """Return the unweighted mean MAPE per product type, across months and regions."""
    return accuracy.groupBy("product_type").agg(
        *named_columns(cells="count(mape)", avg_mape="avg(double(mape))")
    )


def bias_by_version(forecasts: DataFrame) -> DataFrame:
    """Compute MAPE, WAPE and bias per calendar month, product type and forecast version.

    Positive bias indicates over-forecasting.
    """
    return (
        with_actual(forecasts)
        .filter("forecast_units IS NOT NULL AND actual IS NOT NULL")
        .groupBy("month", "product_type", "forecast_version")
        .agg(
            *named_columns(
                lines="count(*)",
                errors=f"sum({_ABS_PERCENTAGE_ERROR})",
                missed="sum(abs(actual - forecast_units))",
                excess="sum(forecast_units - actual)",
                sold="sum(actual)",
            )
        )
        .groupBy(
            *named_columns(month_start=MONTH_START), "product_type", "forecast_version"
        )
        .agg(
            *named_columns(
                lines="sum(lines)",
                mape="sum(errors) / sum(lines)",
                wape="sum(missed) / sum(sold)",
                bias="sum(excess) / sum(sold)",
            )
        )
    )
