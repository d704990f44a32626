"""Streaming monitors for the feed: data quality, hourly revenue and quick cancellations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import line_amount, round_money
from tillroll.functions.parsing import COLUMN_PARSERS, is_unreadable, parse_columns
from tillroll.functions.periods import day_index, hour_start, week_index
from tillroll.functions.rules import (
    any_of,
    all_not_null,
    is_cancelled,
    is_customer_sale,
    is_non_cancelled,
    is_unpaid,
    is_write_off,
)
from tillroll.operators.grid_join import grid_join
from tillroll.operators.lookup import lookup
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Draft
from tillroll.streaming.sink import (
    deduplicate_records,
    start_table_sink,
    with_cached_batch,
    make_upsert_handler,
    weeks_between,
    union_with_stored_rows,
)

QUALITY_TABLE = "hourly_quality"
REVENUE_TABLE = "hourly_country_revenue"
UNTIMELY_TABLE = "untimely_sales"
ALERT_TABLE = "quick_cancellations"

# A sale is on time if its sent_at is within this interval of its invoice_date, in either direction.
LATENESS_THRESHOLD = timedelta(hours=24)
QUICK_CANCELLATION_DAYS = 1

_TRANSACTIONS_TABLE = "sales_and_cancellations"
_PURCHASE_KEY = ("customer_id", "stock_code")


def monitor_quality(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the data-quality profile counts for each hour of sent_at."""
    records = deduplicate_records(feed).withColumn(
        "unreadable", any_of(map(is_unreadable, COLUMN_PARSERS))
    )
    hourly_counts = (
        parse_columns(records, "quantity", "unit_price")
        .groupBy(hour_start("sent_at").alias("hour_start"))
        .agg(
            count("*").alias("record_count"),
            count_if(is_cancelled()).alias("cancelled_count"),
            count_if(~all_not_null("customer_id")).alias("missing_customer_count"),
            count_if(is_write_off()).alias("negative_quantity_count"),
            count_if(is_unpaid()).alias("non_positive_price_count"),
            count_if("unreadable").alias("unreadable_count"),
        )
    )
    return start_table_sink(
        hourly_counts,
        location,
        make_upsert_handler(QUALITY_TABLE, "hour_start"),
        every,
        "update",
    )


def track_hourly_revenue(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain revenue by sale hour and country, routing late or misdated sales to a side table.

    Lateness is based on each sale's sent_at rather than a watermark, so the results don't depend
    on arrival order. exact_revenue holds the unrounded sum.
    """
    key_columns = ["hour_start", "country"]
    is_on_time = F.abs(col("sent_at") - col("invoice_date")) <= LATENESS_THRESHOLD

    def apply_sales_batch(draft: Draft, sales: DataFrame) -> None:
        line_metrics = sales.filter(is_on_time).select(
            hour_start("invoice_date").alias("hour_start"),
            "country",
            lit(1).alias("line_count"),
            col("quantity").alias("units"),
            line_amount().alias("exact_revenue"),
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in line_metrics.columns
            if name not in key_columns
        ]
        hourly_totals = (
            union_with_stored_rows(draft, REVENUE_TABLE, line_metrics, key_columns)
            .groupBy(*key_columns)
            .agg(*sum_exprs)
        )
        hourly_revenue = hourly_totals.withColumn(
            "revenue", round_money(col("exact_revenue"))
        )
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(REVENUE_TABLE, hourly_revenue, key_columns),
            lambda: draft.append(UNTIMELY_TABLE, sales.filter(~is_on_time)),
        )

    sales = parse_columns(feed).filter(
        is_customer_sale() & all_not_null("invoice_date")
    )
    return start_table_sink(
        deduplicate_records(sales),
        location,
        with_cached_batch(apply_sales_batch),
        every,
    )


def flag_quick_cancellations(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each sale that its customer cancels within a day, regardless of arrival order.

    The query is stateless. Sales and cancellations are stored in weekly partitions, and each batch
    reads only the weeks around its own records, both to deduplicate and to find matches.
    """
    is_sale_or_cancellation = is_cancelled() | (
        is_non_cancelled() & (col("quantity") > 0)
    )
    records = parse_columns(feed, "quantity", "invoice_date").filter(
        all_not_null(*_PURCHASE_KEY, "invoice_date") & is_sale_or_cancellation
    )
    transactions = records.select(
        "record_id",
        *_PURCHASE_KEY,
        "invoice_date",
        is_cancelled().alias("cancels"),
        week_index(col("invoice_date")).alias("week"),
    )
    return start_table_sink(transactions, location, _apply_transaction_batch, every)


def _apply_transaction_batch(draft: Draft, batch: DataFrame) -> None:
    invoice_date = col("invoice_date")
    max_delay = timedelta(days=QUICK_CANCELLATION_DAYS)
    stored_rows = batch.limit(0)
    if _TRANSACTIONS_TABLE in draft:
        weeks = weeks_between(batch, invoice_date - max_delay, invoice_date + max_delay)
        stored_rows = draft.read(_TRANSACTIONS_TABLE).filter(
            array_contains(weeks, col("week"))
        )
    new_rows = draft.append(
        _TRANSACTIONS_TABLE,
        batch.distinct().join(stored_rows, "record_id", "left_anti"),
        ["week"],
    )
    stored_rows = lookup(
        stored_rows,
        materialize(new_rows.select(*_PURCHASE_KEY).distinct()),
        _PURCHASE_KEY,
        "left_semi",
    )
    candidates = materialize(
        stored_rows.withColumn("new", lit(False)).unionByName(
            new_rows.withColumn("new", lit(True))
        )
    )

    sales = candidates.filter(~col("cancels")).select(
        *_PURCHASE_KEY, day_index(), "record_id", invoice_date, "new"
    )
    candidate_sale_days = explode(
        sequence(day_index() - QUICK_CANCELLATION_DAYS, day_index())
    )
    cancellations = candidates.filter("cancels").select(
        *_PURCHASE_KEY, candidate_sale_days, "record_id", invoice_date, "new"
    )
    pairs = grid_join(
        sales.toDF(*_PURCHASE_KEY, "day", "sale_record_id", "sold_at", "new_sale"),
        cancellations.toDF(
            *_PURCHASE_KEY,
            "day",
            "cancellation_record_id",
            "cancelled_at",
            "new_cancellation",
        ),
        [*_PURCHASE_KEY, "day"],
    )
    is_quick_cancellation = col("cancelled_at").between(
        col("sold_at"), col("sold_at") + max_delay
    )
    alerts = pairs.filter(
        is_quick_cancellation & (col("new_sale") | col("new_cancellation"))
    )
    alert_columns = [
        "sale_record_id",
        "cancellation_record_id",
        *_PURCHASE_KEY,
        "sold_at",
        "cancelled_at",
    ]
    draft.append(ALERT_TABLE, alerts.select(alert_columns))
