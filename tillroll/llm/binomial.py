"""Exact binomial tail probabilities and confidence bounds (Clopper and Pearson, 1934)."""

import math

import numpy as np

# Terms this many standard deviations from the largest one are negligible in double precision.
_TAIL_CUTOFF = 12


def binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Return P(X <= events) for X ~ Binomial(trials, rate). `rate` must be strictly between 0 and 1."""
    if events >= trials:
        return 1.0
    half_width = math.ceil(
        _TAIL_CUTOFF * (math.sqrt(trials * rate * (1 - rate)) + _TAIL_CUTOFF)
    )
    mean = int(trials * rate)
    k_min = max(0, min(events, mean) - half_width)
    k_max = min(events, mean + half_width)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(k_min + 1)
        - math.lgamma(trials - k_min + 1)
    )
    log_first_term = (
        log_coefficient + k_min * math.log(rate) + (trials - k_min) * math.log1p(-rate)
    )
    k = np.arange(k_min, k_max)
    log_ratios = np.log((trials - k) / (k + 1) * rate / (1 - rate))
    return min(
        1.0,
        math.exp(log_first_term)
        + float(np.exp(log_first_term + np.cumsum(log_ratios)).sum()),
    )


def upper_confidence_bound(events: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the rate at confidence level 1 - `alpha`."""
    low = events / trials if trials else 1.0
    high = 1.0
    while high - low > 1e-9 * high:
        mid = (low + high) / 2
        if binomial_cdf(events, trials, mid) > alpha:
            low = mid
        else:
            high = mid
    return high
