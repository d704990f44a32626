"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.extracts import publish_sketches
from tillroll.sketches import distinct, frequent, quantiles
from tillroll.sources.scratch import scratch_location
from tillroll.sources.tables import read_staging, read_star_schema


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per month and country, and estimate distinct customers and invoices from them.

    A null month or country marks a subtotal over that dimension. Subtotals are computed by merging
    the stored sketches, without rescanning staging.
    """
    return publish_sketches(
        read_staging(spark, data_dir), scratch_location(spark, "sketches")
    )


def approx_month_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of months.

    This gives a quick view of retention between any two months, using one sketch per month.
    """
    return distinct.estimate_month_overlap(read_star_schema(spark, data_dir).invoices)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of staged prices per country.

    Unlike the mean and maximum, these are robust to outliers. Each estimate is an actual price in
    the data.
    """
    return quantiles.estimate_price_quantiles(read_staging(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using approximate quintile cutoffs, so ties get the same score.

    Unlike exact scoring, this needs no sort, and its buckets may differ in size.
    """
    return quantiles.rfm_scores_by_cutoffs(read_star_schema(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent stock codes, customers and invoices in staging, with estimated row counts.

    Every value found in at least 0.5% of non-cancelled rows is included. These are the keys that
    would cause join skew.
    """
    return frequent.find_frequent_keys(read_staging(spark, data_dir))
