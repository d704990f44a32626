"""Detect frequent keys (heavy hitters) in staging that would cause join skew."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, count, inline, lit, struct

from tillroll.functions.rules import all_not_null, is_non_cancelled
from tillroll.sketches.merging import group_for_partial_merge

KEY_COLUMNS = ("stock_code", "customer_id", "invoice_no")


def find_frequent_keys(staging: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every key found in at least `min_share` of non-cancelled rows, and none below half that share.

    A single scan builds a Misra-Gries sketch per column, avoiding a shuffle by key. The sketch is sized to
    keep the count error below a tenth of `min_share`, and the cutoff is midway between the two bounds.
    """
    # At most 2 / min_share values can reach half of min_share, and null may take one more slot.
    top_k = math.ceil(2 / min_share) + 1
    max_items_tracked = math.ceil(40 / min_share)

    def build_sketch(column_name: str) -> Column:
        sketch = call_function(
            "approx_top_k_accumulate", col(column_name), lit(max_items_tracked)
        )
        return struct(lit(column_name).alias("column_name"), sketch.alias("summary"))

    merged_sketch = call_function(
        "approx_top_k_combine", "summary", lit(max_items_tracked)
    )
    top_items = call_function("approx_top_k_estimate", "summary", lit(top_k))
    return (
        group_for_partial_merge(staging.filter(is_non_cancelled()))
        .agg(
            count("*").alias("live_rows"),
            array(*map(build_sketch, KEY_COLUMNS)).alias("summaries"),
        )
        .select("live_rows", inline("summaries"))
        .groupBy("column_name")
        .agg(F.sum("live_rows").alias("live_rows"), merged_sketch.alias("summary"))
        .select(
            "live_rows",
            "column_name",
            inline(top_items).alias("key_value", "estimated_rows"),
        )
        .filter(
            all_not_null("key_value")
            & (col("estimated_rows") >= 0.75 * min_share * col("live_rows"))
        )
        .drop("live_rows")
    )
