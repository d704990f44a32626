"""Reconcile revenue between staging and the star schema, accounting for every difference.

The staging profile and the marts report different monthly revenue. The profile uses each sale's own
date and unrounded price; the star schema excludes rows it cannot store, rounds prices to cents and
assigns every line its invoice's date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when
from pyspark.sql.types import DecimalType

from tillroll.analysis.sales import compute_invoice_totals
from tillroll.functions.money import line_amount, total
from tillroll.functions.parsing import parse_columns
from tillroll.functions.periods import month_index, month_label
from tillroll.functions.rules import (
    all_not_null,
    is_customer_sale,
    is_fact_line,
    is_loadable,
)
from tillroll.schemas import READ_PRICE, Star
from tillroll.star.normalise import fact_amount

_STEPS = ("staged_revenue", "left_out", "rounding", "redated")


def _to_exact_decimal(amount: Column) -> Column:
    return amount.cast(DecimalType(38, READ_PRICE.scale))


def _build_staged_entries(staging: DataFrame, invoices: DataFrame) -> DataFrame:
    """Build monthly reconciliation entries for staged revenue and the expected migration adjustments."""
    is_retained = is_loadable() & is_fact_line()
    has_invoice_date = all_not_null("invoice_date")
    revenue_by_month_pair = (
        parse_columns(staging)
        .filter(is_customer_sale())
        .groupBy("invoice_no", month_index().alias("own_month"))
        .agg(
            F.sum(line_amount()).alias("staged"),
            total(line_amount(), is_retained).alias("kept"),
            total(_to_exact_decimal(fact_amount()), is_retained).alias("stored"),
        )
        .join(invoices, "invoice_no", "left")
        .groupBy("own_month", month_index().alias("invoice_month"))
        .agg(
            F.sum("staged").alias("staged"),
            total(col("kept"), has_invoice_date).alias("kept"),
            total(col("stored"), has_invoice_date).alias("stored"),
        )
    )

    def build_entry(month_column: str, **amounts: Column) -> Column:
        step_columns = (
            _to_exact_decimal(amounts.get(step, lit(0))).alias(step) for step in _STEPS
        )
        return struct(col(month_column).alias("month"), *step_columns)

    source_entry = build_entry(
        "own_month",
        staged_revenue=col("staged"),
        left_out=col("kept") - col("staged"),
        rounding=col("stored") - col("kept"),
        redated=-col("stored"),
    )
    target_entry = when(
        col("stored") != 0, build_entry("invoice_month", redated=col("stored"))
    )
    return revenue_by_month_pair.select(
        inline(array_compact(array(source_entry, target_entry)))
    )


def revenue_reconciliation(staging: DataFrame, star: Star) -> DataFrame:
    """Compute the signed monthly adjustments from staged_revenue to star_revenue, for `star` built from `staging`.

    Sales without a parseable date of their own start in the null-month row. `unexplained`
    is 0 in every row unless the star schema has missing, extra or modified lines.
    """
    star_revenue = compute_invoice_totals(star).select(
        month_index().alias("month"),
        _to_exact_decimal(col("revenue")).alias("star_revenue"),
    )
    return (
        _build_staged_entries(staging, star.invoices)
        .unionByName(star_revenue, allowMissingColumns=True)
        .groupBy("month")
        .agg(*(total(col(name)).alias(name) for name in (*_STEPS, "star_revenue")))
        .withColumn("unexplained", col("star_revenue") - sum(map(col, _STEPS)))
        .withColumn("month", when(all_not_null("month"), month_label()))
    )
