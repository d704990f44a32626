"""Queries that run the models on a data directory's star schema, holding out the last days for testing."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    anomalies,
    clusters,
    customer_value,
    forecasts,
    recommendations,
    scorecard,
)
from tillroll.sources.tables import read_star_schema


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend.

    Uses k-means on the standardised log features. Segments are numbered from 1 by ascending mean
    spend.
    """
    return clusters.rfm_clusters(read_star_schema(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of buying again within 90 days, with the actual outcome.

    Uses a logistic regression trained on earlier periods. The last 90 days are held out.
    """
    return customer_value.repeat_purchase(read_star_schema(spark, data_dir))


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend over the last 90 days.

    The prediction uses only earlier data. previous_spend, the spend in the preceding 90 days, is
    the baseline.
    """
    return customer_value.spend_forecast(read_star_schema(spark, data_dir)).drop(
        "expected_spend"
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, holding out the last 90 days.

    Recommendations are the merchandise products most popular among similar customers that the
    customer has not yet bought.
    """
    return recommendations.recommend(read_star_schema(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for each of the last four weeks.

    The regression is pooled across all products, so those with little history also get a
    forecast.
    """
    return forecasts.product_demand(read_star_schema(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's forecast and actual revenue for each of the last 28 days.

    The forecast combines the country's recent weekly level, its weekday pattern and last year's
    seasonality.
    """
    return forecasts.daily_revenue(read_star_schema(spark, data_dir)).drop(
        "expected_revenue"
    )


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices by how far their size, prices, products or timing deviate from the customer's norm.

    Every invoice with lines gets a score per aspect, an overall anomaly_score, the main_reason and
    an anomaly_rank for prioritising manual review.
    """
    return anomalies.unusual_invoices(read_star_schema(spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's error on the holdout period with that of its baseline."""
    return scorecard.build_scorecard(read_star_schema(spark, data_dir))
