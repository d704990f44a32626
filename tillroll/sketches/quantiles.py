"""Approximate quantiles of prices and customer RFM metrics."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    size,
    struct,
)

from tillroll.analysis import rfm
from tillroll.functions.parsing import parse_columns
from tillroll.functions.rules import all_not_null, is_non_cancelled
from tillroll.schemas import READ_PRICE, Star
from tillroll.sketches.merging import group_for_partial_merge
from tillroll.sources.scratch import materialize

PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.1%.
KLL_SIZE = 4096
# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_PRICE_UNIT = Decimal(1).scaleb(-READ_PRICE.scale)
_SCORE_MEASURES = {
    "r_score": "recency",
    "f_score": "invoice_count",
    "m_score": "amount_spent",
}


def estimate_price_quantiles(staging: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of prices paid by known customers, per country.

    The sketch stores prices as integer millionths, so each estimate is an actual price in the data.
    """
    price_micros = (col("unit_price") * 10**READ_PRICE.scale).cast("long")
    sales = parse_columns(staging, "unit_price").filter(
        is_non_cancelled() & all_not_null("customer_id") & (col("unit_price") > 0)
    )
    sketches = (
        group_for_partial_merge(sales, "country")
        .agg(
            count("*").alias("row_count"),
            kll_sketch_agg_bigint(price_micros, KLL_SIZE).alias("sketch"),
        )
        .groupBy("country")
        .agg(
            F.sum("row_count").alias("row_count"),
            kll_merge_agg_bigint("sketch").alias("sketch"),
        )
    )

    def estimate_quantile(name: str) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(PRICE_QUANTILES[name]))
        return (estimate * _PRICE_UNIT).cast(READ_PRICE).alias(name)

    return sketches.select(
        "country", "row_count", *map(estimate_quantile, PRICE_QUANTILES)
    )


def rfm_scores_by_cutoffs(star: Star) -> DataFrame:
    """Compute RFM scores from approximate quintile cutoffs, without a sort. Ties get the same score."""
    customers = materialize(rfm.measures(star).drop("last_purchase_date"))
    percentiles = [step / rfm.QUINTILES for step in range(1, rfm.QUINTILES)]
    metrics = {
        score: col(metric).cast("double") for score, metric in _SCORE_MEASURES.items()
    }
    cutoffs = struct(
        *(
            percentile_approx(metrics[score], percentiles, PERCENTILE_ACCURACY).alias(
                score
            )
            for score in _SCORE_MEASURES
        )
    )

    def compute_score(score: str) -> Column:
        exceeded_cutoffs = F.filter(
            col("cutoffs")[score], lambda cutoff: cutoff < metrics[score]
        )
        return (size(exceeded_cutoffs) + 1).alias(score)

    with_cutoffs = customers.withColumn("cutoffs", customers.agg(cutoffs).scalar())
    return with_cutoffs.select(*customers.columns, *map(compute_score, _SCORE_MEASURES))
