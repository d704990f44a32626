"""Repeat purchase probability and spend forecast per customer for the next 90 days.

Customer features are computed as of several forecast origins. The models are trained on the earlier
origins, whose outcomes are fully observed by the cutoff, and then score the snapshot at the cutoff.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    when,
)

from tillroll.analysis.sales import compute_invoice_totals
from tillroll.functions.money import round_money, total
from tillroll.functions.periods import day_index
from tillroll.models.backtest import fit_scale_factors, hold_out
from tillroll.schemas import Star
from tillroll.sources.scratch import materialize

HORIZON_DAYS = 90
# Four horizons cover a year, so no season dominates the training data.
TRAINING_PERIODS = 4

# Time constants, in days, for the exponential decay of past invoices.
_SHORT_MEMORY, _LONG_MEMORY = 90, 365
# Days added to a customer's tenure so that a single recent invoice doesn't inflate their daily rate.
_AGE_PRIOR = 60
# Replaces a fitted scale of 0 so that the predictions still rank customers.
_EPSILON = 1e-12

_FEATURES = (
    "idle_days",
    "age_days",
    "invoices",
    "recent_invoices",
    "faded_invoices",
    "spend",
)


def _build_snapshots(
    star: Star, held_out_days: int, training_periods: int
) -> DataFrame:
    """Build one row per customer and period. Period 0 starts after the cutoff, the others before it."""
    training_window = hold_out(star.invoices, held_out_days)
    # Shorten the periods when history is limited, so that there is still data to train on.
    period_days = max(
        1,
        min(
            HORIZON_DAYS, (training_window.cutoff - training_window.first_day + 1) // 2
        ),
    )
    horizon = when(col("period") == 0, HORIZON_DAYS).otherwise(period_days)
    age, revenue = col("age"), col("revenue")
    is_past = age >= 0

    def decayed_sum(value: Column, decay_days: int) -> Column:
        return total(value * exp(-age / decay_days), is_past)

    # Decay-weighted customer tenure, used to convert decayed spend into a daily rate.
    exposure = _LONG_MEMORY * -expm1(-(F.max(age) + _AGE_PRIOR) / _LONG_MEMORY)
    return materialize(
        compute_invoice_totals(star, how="left")
        .withColumn("period", explode(lit(list(range(training_periods + 1)))))
        .withColumn(
            "age", training_window.cutoff - col("period") * period_days - day_index()
        )
        .filter(age >= -horizon)
        .groupBy("customer_id", "period")
        .agg(
            F.min(when(is_past, age)).alias("idle_days"),
            F.max(age).alias("age_days"),
            count_if(is_past).alias("invoices"),
            decayed_sum(lit(1), _SHORT_MEMORY).alias("recent_invoices"),
            decayed_sum(lit(1), _LONG_MEMORY).alias("faded_invoices"),
            total(revenue, is_past).alias("spend"),
            (decayed_sum(revenue, _LONG_MEMORY) / exposure * horizon).alias(
                "usual_spend"
            ),
            round_money(total(revenue, is_past & (age < HORIZON_DAYS))).alias(
                "previous_spend"
            ),
            bool_or(~is_past).alias("bought_again"),
            round_money(total(revenue, ~is_past)).alias("actual_spend"),
        )
        .filter(col("invoices") > 0)
    )


def _fit_repeat_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression on bought_again and return the probability as a column expression."""
    features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _FEATURES
    ]
    row_count, positive_count = train_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    labelled = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.005, tol=1e-5).fit(labelled)
    log_odds = sum(
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-log_odds - model.intercept))


def repeat_purchase(
    star: Star,
    held_out_days: int = HORIZON_DAYS,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Return each customer's probability of buying again within the horizon, with the actual outcome.

    Each customer contributes at most one labelled example for each of the latest `training_periods` horizons.
    """
    snapshots = _build_snapshots(star, held_out_days, training_periods)
    probability = _fit_repeat_probability(snapshots.filter("period > 0")).alias(
        "probability"
    )
    return snapshots.filter("period = 0").select(
        "customer_id", probability, "bought_again"
    )


def spend_forecast(
    star: Star,
    held_out_days: int = HORIZON_DAYS,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Forecast each customer's spend over the horizon, with their actual spend before and after the cutoff.

    The base estimate, usual spend times repeat probability, is scaled in two ways. predicted_spend
    minimises absolute error, so it reflects typical spend; expected_spend is calibrated to the total.
    """
    snapshots = _build_snapshots(star, held_out_days, training_periods)
    train_df = snapshots.filter("period > 0")
    estimate = _fit_repeat_probability(train_df) * greatest("usual_spend", lit(0.0))
    scale, mean_scale = (
        fit_scale_factors(train_df, estimate, col("actual_spend")).fillna(1.0).first()
    )
    return snapshots.filter("period = 0").select(
        "customer_id",
        "previous_spend",
        "actual_spend",
        (estimate * (scale or _EPSILON)).alias("predicted_spend"),
        (estimate * mean_scale).alias("expected_spend"),
    )
