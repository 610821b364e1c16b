"""Reports on demand forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import forecasts
from tallyhouse.plans.layers import Layers

_FORECAST_TABLE = "fact_demand_forecast_vs_actual"


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean absolute percentage error (MAPE) per month label, region and product type."""
    return Layers(spark, data_dir).mart("forecast_accuracy")


def forecast_accuracy_by_calendar_month(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return forecast accuracy with month labels normalized to calendar months."""
    forecast_df = Layers(spark, data_dir).table(_FORECAST_TABLE)
    return forecasts.forecast_accuracy(forecasts.normalize_months(forecast_df))


def worst_forecast_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank region and product type segments by mean monthly forecast error."""
    return forecasts.worst_segments(forecast_accuracy(spark, data_dir))


def mape_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average MAPE per product type."""
    return forecasts.mape_by_product_type(forecast_accuracy(spark, data_dir))


def forecast_bias_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error and bias of each forecast version per month and product type."""
    return forecasts.bias_by_version(Layers(spark, data_dir).table(_FORECAST_TABLE))
