"""Shared forecasting utilities: holdout splits, seasonality, and calibration on earlier periods."""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    from_json,
    greatest,
    lit,
    ln,
    pmod,
    when,
    zeroifnull,
)

from tillroll.functions.periods import day_index

WEEKS_PER_YEAR = 52

# Number of weeks before the forecast origin that form the baseline for seasonal factors.
_SEASON_BASE_WEEKS = 8
# Pseudo-count added to both weekly invoice counts, so sparse history gives a factor close to 1.
_SEASON_PRIOR = 10

# Scale factors are estimated at a relative resolution of 1 / _SCALE_STEPS, regardless of magnitude.
_SCALE_STEPS = 200


class TrainingWindow(NamedTuple):
    """The inclusive range of day indexes that a model may be trained on."""

    first_day: int
    cutoff: int

    def weeks_ago(self) -> Column:
        """Return an invoice's age in whole weeks at the cutoff. The first week after the cutoff is -1."""
        return floor((self.cutoff - day_index()) / 7)

    def origins(self, step: int) -> range:
        """Return forecast origins every `step` weeks from the cutoff to the first day, in weeks before the cutoff."""
        return range(0, max(0, self.cutoff - self.first_day) // 7 + 1, step)

    def weekday(self, timestamp_col: str = "invoice_date") -> Column:
        """Return the day's offset within its week, from 0 to 6. Weeks start on the day after the cutoff."""
        return pmod(day_index(timestamp_col) - self.cutoff - 1, lit(7))


def hold_out(invoices: DataFrame, holdout_days: int) -> TrainingWindow:
    """Return the training window that excludes the last `holdout_days` days. Zero means no holdout."""
    first_day, last_day = invoices.agg(F.min(day_index()), F.max(day_index())).first()
    return TrainingWindow(first_day or 0, (last_day or 0) - holdout_days)


def seasonal_factor(
    invoices: DataFrame,
    history: TrainingWindow,
    origins: Sequence[int],
    horizon_weeks: int,
) -> Column:
    """Return the prior-year invoice volume of week `week_number` after `origin`, relative to the pre-origin baseline.

    Origins are in weeks before the cutoff. The factor is damped by a square root, since it is based on
    only one year of data, and is 1 where the history is too short.
    """
    lookback = WEEKS_PER_YEAR + _SEASON_BASE_WEEKS
    weeks_ago = history.weeks_ago()
    counts = dict(
        invoices.filter(weeks_ago.between(0, max(origins) + lookback))
        .groupBy(weeks_ago)
        .count()
        .collect()
    )

    def compute_factor(origin: int, week: int) -> float:
        if history.cutoff - history.first_day < 7 * (origin + lookback):
            return 1.0
        prior_year_origin = origin + WEEKS_PER_YEAR
        baseline = (
            sum(counts.get(prior_year_origin + n, 0) for n in range(_SEASON_BASE_WEEKS))
            / _SEASON_BASE_WEEKS
        )
        return math.sqrt(
            (counts.get(prior_year_origin - week, 0) + _SEASON_PRIOR)
            / (baseline + _SEASON_PRIOR)
        )

    factors = {
        origin: [compute_factor(origin, week + 1) for week in range(horizon_weeks)]
        for origin in origins
    }
    factors_by_origin = from_json(
        lit(json.dumps(factors)), "map<string, array<double>>"
    )
    return factors_by_origin[col("origin").cast("string")][col("week_number") - 1]


def fit_scale_factors(
    examples: DataFrame, estimate: Column, actual: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Fit per-group factors for positive estimates: `scale` minimizes absolute error and `mean_scale` removes bias.

    `scale` is the median of actual / estimate, weighted by the estimate. It is computed from a histogram
    with logarithmic bins and one bin for non-positive ratios, which avoids sorting the examples.
    """
    binned_ratio = zeroifnull(
        exp(F.round(ln(actual / estimate) * _SCALE_STEPS) / _SCALE_STEPS)
    )
    window = Window.partitionBy(*group_by)
    at_or_above_median = 2 * F.sum("weight").over(window.orderBy("scale")) >= F.sum(
        "weight"
    ).over(window)
    return (
        examples.filter(estimate > 0)
        .groupBy(*group_by, binned_ratio.alias("scale"))
        .agg(
            F.sum(estimate).alias("weight"),
            F.sum(greatest(actual, lit(0))).alias("actual"),
        )
        .withColumn("past_middle", at_or_above_median)
        .groupBy(*group_by)
        .agg(
            F.min(when(col("past_middle"), col("scale"))).alias("scale"),
            (F.sum("actual") / F.sum("weight")).alias("mean_scale"),
        )
    )
