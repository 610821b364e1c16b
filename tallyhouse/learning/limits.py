"""Bounds for clamping model inputs, so that a single outlier cannot dominate a fit."""

from dataclasses import dataclass

type Range = tuple[float, float]


@dataclass(frozen=True)
class Limits:
    """Model input bounds. Out-of-range values are clamped; no rows are dropped.

    The exception is ``plausible_degrees``: temperatures outside it are excluded from the means,
    and their rate is tracked as a separate signal.
    """

    plausible_degrees: Range = (-20, 100)
    days_allowed: Range = (-1, 15)
    price: Range = (0, 1e6)
    shipping_cost: Range = (0, 1e9)
    discount: Range = (0, 1)
    earlier_claims: Range = (0, 3)
    device_excess: Range = (-5, 5)
    log_forecast_miss: Range = (-1.5, 1.5)
    # Anomaly detection: the winsorization cap for estimating between-unit variance, the variance
    # floor for a reading, and the number of readings at which a unit's weight is capped.
    ordinary_deviations: float = 3.0
    least_variance: float = 1e-6
    full_weight_readings: int = 30
