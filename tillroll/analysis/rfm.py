"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    sort_array,
    when,
)

from tillroll.analysis.sales import compute_invoice_totals, get_latest_period
from tillroll.functions.money import round_money, percentage, ratio
from tillroll.functions.periods import day_index, month_index, month_label
from tillroll.functions.rules import first_matching_label, has_known_country
from tillroll.operators.ranking import with_tiles
from tillroll.schemas import Star

QUINTILES = 5
DECILES = 10

# Minimum total RFM score for each segment. These are the integer thresholds equivalent to mean
# scores of 4.5, 3.5, 2.5 and 1.5.
SEGMENT_MIN_SCORES = {
    "Top Customers": 14,
    "High Value Customers": 11,
    "Medium Value Customers": 8,
    "Low Value Customers": 5,
}
LOWEST_SEGMENT = "Lost Customers"
UNSCORED_SEGMENT = "New"


def _aggregate_purchases(
    star: Star, *periods: Column, totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate invoices that have lines by customer and optional period, then join the customer dimension."""
    return (
        (compute_invoice_totals(star) if totals is None else totals)
        .select("*", *(period.alias("period") for period in periods))
        .groupBy("customer_id", *("period" for _ in periods))
        .agg(
            F.max("invoice_date").alias("last_purchase_date"),
            count("*").alias("invoice_count"),
            round_money(F.sum("revenue")).alias("amount_spent"),
        )
        .join(star.customers, "customer_id")
    )


def measures(star: Star) -> DataFrame:
    """Compute RFM metrics for each customer with purchases.

    Recency is measured in days, as of the day after the latest invoice in the dataset.
    """
    recency = (
        get_latest_period(star.invoices, day_index())
        + 1
        - day_index("last_purchase_date")
    )
    return _aggregate_purchases(star).select(
        "customer_id",
        "last_purchase_date",
        recency.alias("recency"),
        "invoice_count",
        "amount_spent",
    )


def with_scores(
    customers: DataFrame,
    period_columns: Sequence[str] = (),
    recent_scores_high: bool = False,
) -> DataFrame:
    """Add r_score, f_score and m_score as exact quintiles, breaking ties by customer_id.

    Each score increases with its metric, so by default the most recent buyers get r_score 1. Set
    `recent_scores_high` for conventional RFM scoring, where they score highest.
    """
    return with_tiles(
        customers,
        _score_sort_keys(recent_scores_high),
        "customer_id",
        QUINTILES,
        period_columns,
    )


def _score_sort_keys(recent_scores_high: bool) -> dict[str, Column]:
    last_purchase_day = day_index("last_purchase_date")
    return {
        "r_score": last_purchase_day if recent_scores_high else -last_purchase_day,
        "f_score": col("invoice_count"),
        "m_score": col("amount_spent"),
    }


def segment_label(r_score_column: str = "r_score") -> Column:
    """Return the segment label for the total RFM score."""
    total_score = col(r_score_column) + col("f_score") + col("m_score")
    conditions = {
        segment: total_score >= min_score
        for segment, min_score in SEGMENT_MIN_SCORES.items()
    }
    return first_matching_label(conditions, LOWEST_SEGMENT).alias("category")


def segment_customers(
    star: Star, recent_scores_high: bool = False, totals: DataFrame | None = None
) -> DataFrame:
    """Return the total spend and RFM segment of each customer with purchases.

    Pass `totals` to reuse a precomputed result of `compute_invoice_totals`.
    """
    scored = with_scores(
        _aggregate_purchases(star, totals=totals).drop("country"),
        recent_scores_high=recent_scores_high,
    )
    return scored.select("customer_id", "amount_spent", segment_label())


def compute_segment_sizes(segments: DataFrame, *group_columns: str) -> DataFrame:
    """Compute customer count and total revenue by segment and any additional grouping columns."""
    return segments.groupBy(*group_columns, "category").agg(
        count("*").alias("customer_count"), F.sum("amount_spent").alias("total_revenue")
    )


def _percent_of_total(value: Column) -> Column:
    """Return `value` as a percentage of its total over all rows.

    Uses an unpartitioned window, so only apply it to small summary tables.
    """
    return percentage(value, F.sum(value).over(Window.partitionBy()))


def summarize_segments(segments: DataFrame) -> DataFrame:
    """Summarize each segment's size, revenue and share of the totals, ordered by descending revenue."""
    customer_count = col("customer_count")
    revenue = col("total_revenue")
    return (
        compute_segment_sizes(segments)
        .select(
            "*",
            ratio(revenue, customer_count).alias("average_revenue_per_customer"),
            _percent_of_total(customer_count).alias("percentage_of_total_customers"),
            _percent_of_total(revenue).alias("percentage_of_total_revenue"),
        )
        .orderBy(revenue.desc(), "category")
    )


def segments_by_country(star: Star) -> DataFrame:
    """Compute segment sizes per known country. Scores are computed across all countries."""
    scored = with_scores(_aggregate_purchases(star)).filter(has_known_country())
    return compute_segment_sizes(scored.select("*", segment_label()), "country")


def recency_direction_effect(star: Star) -> DataFrame:
    """Cross-tabulate customer count and revenue by segment under default and conventional recency scoring."""
    sort_keys = _score_sort_keys(recent_scores_high=False)
    sort_keys["textbook_r_score"] = _score_sort_keys(recent_scores_high=True)["r_score"]
    scored = with_tiles(
        _aggregate_purchases(star).drop("country"), sort_keys, "customer_id", QUINTILES
    )
    textbook_segment = segment_label("textbook_r_score").alias("textbook_category")
    return compute_segment_sizes(
        scored.select("amount_spent", segment_label(), textbook_segment),
        "textbook_category",
    )


def revenue_concentration(star: Star) -> DataFrame:
    """Compute the revenue share of each customer spend decile. Decile 1 holds the top spenders."""
    revenue = col("total_revenue")
    customer_spend = _aggregate_purchases(star).select("customer_id", "amount_spent")
    running_total = F.sum(revenue).over(Window.orderBy("decile"))
    return (
        with_tiles(
            customer_spend, {"decile": -col("amount_spent")}, "customer_id", DECILES
        )
        .groupBy("decile")
        .agg(
            count("*").alias("customer_count"),
            F.sum("amount_spent").alias("total_revenue"),
        )
        .withColumn("percentage_of_total_revenue", _percent_of_total(revenue))
        .withColumn(
            "cumulative_percentage",
            percentage(running_total, F.sum(revenue).over(Window.partitionBy())),
        )
    )


def _compute_segments_as_of(star: Star, period: Column, snapshots: Column) -> DataFrame:
    """Compute point-in-time segments for each snapshot, from invoices up to and including its period.

    `snapshots` is the sorted array of all periods. The fact table is scanned once: each customer's
    cumulative metrics are forward-filled across snapshots until their next period with a purchase.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    cumulative_metrics = _aggregate_purchases(star, period).select(
        "customer_id",
        F.max("last_purchase_date").over(customer_window).alias("last_purchase_date"),
        F.sum("invoice_count").over(customer_window).alias("invoice_count"),
        F.sum("amount_spent").over(customer_window).alias("amount_spent"),
        col("period").alias("since"),
        lead("period").over(customer_window).alias("until"),
    )
    snapshots_in_range = F.filter(
        "snapshots",
        lambda snapshot: (snapshot >= col("since"))
        & coalesce(snapshot < col("until"), lit(True)),
    )
    snapshot_metrics = (
        cumulative_metrics.withColumn("snapshots", snapshots)
        .withColumn("snapshot", explode(snapshots_in_range))
        .drop("snapshots", "since", "until")
    )
    return with_scores(snapshot_metrics, ["snapshot"]).select(
        "snapshot", "customer_id", "amount_spent", segment_label()
    )


def compute_monthly_segments(star: Star) -> DataFrame:
    """Compute each customer's cumulative spend and segment at the end of every month with an invoice."""
    months = star.invoices.agg(sort_array(collect_set(month_index()))).scalar()
    segments = _compute_segments_as_of(star, month_index(), months)
    return segments.select(
        month_label("snapshot").alias("month"),
        "customer_id",
        "amount_spent",
        "category",
    )


def count_segment_transitions(star: Star, lookback_days: int = 90) -> DataFrame:
    """Count customers per segment transition over the last `lookback_days` days."""
    is_recent = (
        day_index() > get_latest_period(star.invoices, day_index()) - lookback_days
    )
    is_current = col("snapshot")
    segment = col("category")
    return (
        _compute_segments_as_of(star, is_recent, lit([False, True]))
        .groupBy("customer_id")
        .agg(
            coalesce(F.max(when(~is_current, segment)), lit(UNSCORED_SEGMENT)).alias(
                "from_category"
            ),
            F.max(when(is_current, segment)).alias("to_category"),
        )
        .groupBy("from_category", "to_category")
        .agg(count("*").alias("customer_count"))
    )
