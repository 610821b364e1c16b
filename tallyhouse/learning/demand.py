"""Correct the planners' forecasts for each product type's bias and seasonality."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import clamp
from tallyhouse.functions.sql import named_columns
from tallyhouse.learning.evaluation import Prediction
from tallyhouse.learning.limits import Limits
from tallyhouse.models.forecasts import MONTH_START, with_actual
from tallyhouse.runtime import materialize

# Zero-error pseudo-observations, which shrink factors estimated from few lines toward 1.
_PRIOR_LINES = 1
_NEIGHBOUR_WEIGHT = 0.5


def fit_correction_factors(history: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Fit a multiplicative forecast ``factor`` per product ``type`` and ``season`` (month 1 to 12).

    The log of actual over forecast is modelled as a per-type bias plus a seasonal effect. Each
    month's effect is smoothed with the two adjacent months, since seasonality changes gradually.
    """
    log_error = clamp("ln(actual / forecast_units)", *limits.log_forecast_miss)
    window = "OVER (PARTITION BY type)"
    distance = "least(pmod(season - seen_in, 12), pmod(seen_in - season, 12))"
    weight = (
        f"CASE {distance} WHEN 0 THEN 1D WHEN 1 THEN {_NEIGHBOUR_WEIGHT}D ELSE 0D END"
    )
    seasonality = f"sum({weight} * (missed - lines * lean)) / (sum({weight} * lines) + {_PRIOR_LINES})"
    return (
        history.filter("actual IS NOT NULL AND forecast_units > 0")
        .groupBy("type", *named_columns(seen_in="season"))
        .agg(*named_columns(lines="count(*)", missed=f"sum({log_error})"))
        .selectExpr(
            "*",
            f"sum(missed) {window} / (sum(lines) {window} + {_PRIOR_LINES}) AS lean",
        )
        .selectExpr("*", "explode(sequence(1, 12)) AS season")
        .groupBy("type", "season")
        .agg(*named_columns(factor=f"exp(max(lean) + {seasonality})"))
    )


def predict_demand(
    forecasts: DataFrame, cutoff: date, limits: Limits = Limits()
) -> Prediction:
    """Predict the units of every forecast line from the month of ``cutoff`` onward.

    ``quality`` compares the mean absolute percentage error (MAPE) of the model and the planners.
    """
    valid_df = with_actual(forecasts).filter("forecast_units IS NOT NULL")
    columns = ["forecast_id", "product_type", "forecast_units", "actual"]
    features_df = materialize(
        valid_df.select(*columns, *named_columns(month_start=MONTH_START))
    ).select(
        "*", *named_columns(type="struct(product_type)", season="month(month_start)")
    )
    factors = materialize(
        fit_correction_factors(
            features_df.filter(features_df["month_start"] < cutoff), limits
        )
    )
    predictions = (
        features_df.filter(features_df["month_start"] >= cutoff)
        .join(factors, ["type", "season"], "left")
        .selectExpr(
            "forecast_id",
            "month_start",
            "forecast_units",
            "actual",
            "greatest(forecast_units, 0) * coalesce(factor, 1) AS predicted_units",
        )
    )
    metrics = predictions.select(
        *named_columns(
            rows="count(actual)",
            model_mape="avg(abs(actual - predicted_units) / actual)",
            planner_mape="avg(abs(actual - forecast_units) / actual)",
        )
    )
    return Prediction(predictions, metrics.first().asDict())
