"""Restate the revenue of closed months to account for late-arriving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, struct, when, zeroifnull

from tillroll.analysis.sales import compute_invoice_totals
from tillroll.functions.money import line_amount, round_money
from tillroll.functions.parsing import parse_columns
from tillroll.functions.periods import month_index, month_label
from tillroll.functions.rules import all_not_null, is_non_cancelled
from tillroll.schemas import Star
from tillroll.sources.scratch import materialize
from tillroll.sources.store import publish_table, publishing
from tillroll.star.normalise import fact_amount

MONTHLY_TABLE = "monthly_revenue"


def publish_monthly_baseline(star: Star, location: str) -> None:
    """Publish baseline monthly revenue, with restated revenue equal to published revenue."""
    revenue = round_money(F.sum("revenue"))
    by_month = compute_invoice_totals(star).groupBy(month_index().alias("month"))
    baseline = by_month.agg(
        revenue.alias("published_revenue"), revenue.alias("restated_revenue")
    )
    publish_table(baseline.withColumn("month", month_label()), location, MONTHLY_TABLE)


def compute_monthly_adjustments(star: Star, feed: DataFrame) -> DataFrame:
    """Compute the net revenue adjustment per month, considering only the invoices in the feed.

    Each invoice's stored revenue is subtracted from its stored month, and its stored and new revenue
    are added to the month of its earliest date.
    """
    incoming = materialize(
        parse_columns(feed.filter(is_non_cancelled() & all_not_null("customer_id")))
        .select(
            "record_id", "invoice_no", "invoice_date", fact_amount().alias("amount")
        )
        .distinct()
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_date").alias("delivered_date"), F.sum("amount").alias("new")
        )
    )
    # Aggregate first so that a very large invoice can't skew a shuffle join. If the batch is small enough
    # to broadcast, Spark pushes the join below the aggregation.
    stored_totals = (
        star.invoice_lines.groupBy("invoice_no")
        .agg(F.sum(line_amount()).alias("stored"))
        .join(incoming, "invoice_no", "left_semi")
    )
    headers = star.invoices.join(incoming, "invoice_no", "left_semi")
    affected_invoices = incoming.join(headers, "invoice_no", "left").join(
        stored_totals, "invoice_no", "left"
    )

    def make_entry(date: Column, amount: Column) -> Column:
        return struct(date.alias("date"), round_money(amount).alias("amount"))

    merged_date = least("invoice_date", "delivered_date")
    entries = array(
        make_entry(col("invoice_date"), -col("stored")),
        make_entry(merged_date, col("stored")),
        make_entry(merged_date, col("new")),
    )
    return (
        affected_invoices.select(inline(entries))
        .filter(all_not_null("date", "amount"))
        .groupBy(month_index("date").alias("month"))
        .agg(F.sum("amount").alias("adjustment"))
        .withColumn("month", month_label())
    )


def restate(star: Star, feed: DataFrame, location: str) -> DataFrame:
    """Apply the feed's adjustments to the table that `publish_monthly_baseline` published from `star`.

    `feed` must contain all batches since the baseline. Only months whose revenue changes are written.
    Returns every month with its published and restated revenue.
    """
    published = round_money(zeroifnull("published_revenue"))
    with publishing(feed.sparkSession, location) as draft:
        months = draft.read(MONTHLY_TABLE).join(
            compute_monthly_adjustments(star, feed), "month", "full"
        )
        has_lines = all_not_null("published_revenue") | all_not_null("adjustment")
        restated = when(has_lines, round_money(published + zeroifnull("adjustment")))
        changed = months.filter(~restated.eqNullSafe(col("restated_revenue"))).select(
            "month",
            "published_revenue",
            restated.alias("restated_revenue"),
            (~has_lines).alias("gone"),
        )
        draft.upsert(MONTHLY_TABLE, changed, ["month"], removed="gone")
    return draft.read(MONTHLY_TABLE).withColumns(
        {
            "published_revenue": published,
            "difference": round_money(col("restated_revenue") - published),
        }
    )
