"""Publish model predictions for the period after the latest stored invoice."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    anomalies,
    clusters,
    customer_value,
    forecasts,
    recommendations,
)
from tillroll.operators.frames import row_counts
from tillroll.schemas import Star
from tillroll.session import run_concurrently
from tillroll.sources.store import publishing
from tillroll.sources.tables import open_star

# There is no holdout period, so the models train on all available data.
MODELS: dict[str, Callable[[Star], DataFrame]] = {
    "customer_clusters": clusters.rfm_clusters,
    "repeat_purchase": partial(customer_value.repeat_purchase, held_out_days=0),
    "customer_spend": partial(customer_value.spend_forecast, held_out_days=0),
    "offers": partial(recommendations.recommend, held_out_days=0),
    "product_demand": partial(forecasts.product_demand, held_out_days=0),
    "daily_revenue": partial(forecasts.daily_revenue, held_out_days=0),
    "unusual_invoices": anomalies.unusual_invoices,
}

# Actuals used for backtesting. They are not yet available for the forecast period.
_OUTCOME_COLUMNS = ("bought_again", "actual_spend", "actual_units", "actual_revenue")


def publish_predictions(
    spark: SparkSession, star_location: str, output_location: str
) -> DataFrame:
    """Fit all models, atomically overwrite their output tables, and return the row counts."""
    star = open_star(spark, star_location)
    with publishing(spark, output_location) as draft:

        def write_predictions(name: str) -> None:
            draft.replace(name, MODELS[name](star).drop(*_OUTCOME_COLUMNS))

        run_concurrently(spark, *(partial(write_predictions, name) for name in MODELS))
    return row_counts({name: draft.read(name) for name in MODELS})
