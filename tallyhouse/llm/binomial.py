"""Exact one-sided inference on a binomial rate."""

import math

import numpy as np

_BISECTION_STEPS = 50


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return P(X <= ``successes``) for a binomial X. ``rate`` must be strictly between 0 and 1."""
    if successes >= trials:
        return 1.0
    counts = np.arange(successes)
    log_ratios = np.log((trials - counts) / (counts + 1)) + math.log(rate / (1 - rate))
    log_pmf = trials * math.log1p(-rate) + np.concatenate([[0], np.cumsum(log_ratios)])
    return min(1.0, math.exp(np.logaddexp.reduce(log_pmf)))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        if binomial_cdf(successes, trials, mid) > alpha:
            low = mid
        else:
            high = mid
    return high
