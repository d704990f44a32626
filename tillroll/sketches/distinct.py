"""Approximate distinct counts of customers and invoices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillroll.functions.parsing import parse_columns
from tillroll.functions.periods import month_index, month_label
from tillroll.functions.rules import all_not_null, is_non_cancelled
from tillroll.sketches.merging import group_for_partial_merge
from tillroll.sources.scratch import materialize

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# 2^16 theta entries: at most 1 MB per sketch, with a standard error of 0.4%.
THETA_PRECISION = 16


def _hash_column(column_name: str) -> Column:
    """Hash non-null values, because sketches would otherwise ignore empty strings."""
    return when(all_not_null(column_name), xxhash64(column_name))


def build_month_country_sketches(staging: DataFrame) -> DataFrame:
    """Count non-cancelled rows and build mergeable customer and invoice sketches per month and country."""
    valid_rows = parse_columns(staging, "invoice_date").filter(
        is_non_cancelled() & all_not_null("country", "invoice_date")
    )
    return (
        group_for_partial_merge(valid_rows, month_index().alias("month"), "country")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(_hash_column("customer_id"), HLL_PRECISION).alias(
                "customers"
            ),
            hll_sketch_agg(_hash_column("invoice_no"), HLL_PRECISION).alias("invoices"),
        )
        .groupBy("month", "country")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("customers").alias("customers"),
            hll_union_agg("invoices").alias("invoices"),
        )
        .withColumn("month", month_label())
    )


def estimate_subtotals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by month and country from sketches alone. Null means all months or countries."""
    return sketches.cube("month", "country").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        hll_sketch_estimate(hll_union_agg("invoices")).alias("approx_invoices"),
    )


def estimate_month_overlap(invoices: DataFrame) -> DataFrame:
    """Estimate the customer overlap between each pair of months, using one theta sketch per month."""
    monthly_sketches = materialize(
        group_for_partial_merge(invoices, month_index().alias("month"))
        .agg(
            theta_sketch_agg(_hash_column("customer_id"), THETA_PRECISION).alias(
                "customers"
            )
        )
        .groupBy("month")
        .agg(theta_union_agg("customers", THETA_PRECISION).alias("customers"))
    )
    later_months_window = Window.orderBy(desc("month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # There is one row per month, so both the unpartitioned window and the number of pairs stay small.
    months = monthly_sketches.select(
        "month", collect_list("month").over(later_months_window)
    ).toDF("first", "later")
    intersection = theta_intersection("in_first", "in_second")
    return (
        months.select("first", explode("later").alias("second"))
        .join(monthly_sketches.toDF("first", "in_first"), "first")
        .join(monthly_sketches.toDF("second", "in_second"), "second")
        .select(
            month_label("first").alias("first_month"),
            month_label("second").alias("second_month"),
            theta_sketch_estimate("in_first").alias("approx_first_customers"),
            theta_sketch_estimate(intersection).alias("approx_shared_customers"),
        )
    )
