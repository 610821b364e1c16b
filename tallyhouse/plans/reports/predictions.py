"""Reports that train a model on rows before a cutoff date and score the rows after it.

Each prints evaluation metrics to stderr, computed on post-cutoff rows with a known outcome. The
functions in ``tallyhouse.learning`` return the same metrics.
"""

import sys
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import demand, risks
from tallyhouse.learning.classifier import Prediction
from tallyhouse.plans.layers import Layers

CUTOFF = date(2026, 7, 1)


def _report_prediction(model_name: str, prediction: Prediction) -> DataFrame:
    print(
        f"Quality of the {model_name} model after the cutoff: {prediction.quality}",
        file=sys.stderr,
    )
    return prediction.rows


def late_delivery_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each parcel's probability of late delivery at dispatch time."""
    shipments = Layers(spark, data_dir).table("fact_shipments")
    return _report_prediction(
        "late delivery", risks.predict_late_delivery(shipments, cutoff)
    )


def return_risk_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each order line is returned."""
    inputs = Layers(spark, data_dir).tables("order_fulfillment", "dim_product")
    return _report_prediction("return risk", risks.predict_return_risk(*inputs, cutoff))


def warranty_claim_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of a warranty claim within six months for each device with telemetry."""
    inputs = Layers(spark, data_dir).tables(
        "fact_device_telemetry", "fact_warranty_claims", "dim_device", "dim_product"
    )
    return _report_prediction(
        "warranty claim", risks.predict_warranty_claim(*inputs, cutoff)
    )


def demand_forecast_correction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Correct the planners' forecasts for each product type's bias and seasonality."""
    forecast_df = Layers(spark, data_dir).table("fact_demand_forecast_vs_actual")
    return _report_prediction("demand", demand.predict_demand(forecast_df, cutoff))
