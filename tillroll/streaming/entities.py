"""Streaming updates to invoices and products, whose records arrive across batches and out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import round_money, total
from tillroll.functions.parsing import parse_columns
from tillroll.functions.rules import all_not_null, is_non_cancelled
from tillroll.operators.mode import most_frequent
from tillroll.schemas import STAR_TABLES
from tillroll.sources.store import Draft
from tillroll.star.normalise import fact_amount, invoice_header_aggregates
from tillroll.streaming.sink import (
    deduplicate_records,
    start_table_sink,
    with_cached_batch,
    make_upsert_handler,
    union_with_stored_rows,
)

INVOICE_TABLE = "invoice_totals"
PRODUCT_TABLE = "product_descriptions"


def track_invoices(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each invoice's header, line count and total, using the same rules as the migration."""
    header_columns = STAR_TABLES["invoices"].schema.names
    records_df = parse_columns(feed).filter(
        is_non_cancelled() & all_not_null("customer_id")
    )
    invoices_df = (
        deduplicate_records(
            records_df.select(
                "record_id", *header_columns, fact_amount().alias("amount")
            )
        )
        .groupBy("invoice_no")
        .agg(
            *invoice_header_aggregates(),
            count("amount").alias("line_count"),
            round_money(total(col("amount"))).alias("invoice_total"),
        )
    )
    return start_table_sink(
        invoices_df,
        location,
        make_upsert_handler(INVOICE_TABLE, "invoice_no"),
        every,
        "update",
    )


def track_descriptions(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each stock code's most frequent description.

    State holds one count per stock code and one per (stock code, description) pair. Counts only
    increase, so the new mode is either the stored one or a description updated in this micro-batch.
    """
    counts_df = (
        deduplicate_records(
            feed.filter(is_non_cancelled() & all_not_null("stock_code"))
        )
        .groupingSets(
            [["stock_code", "description"], ["stock_code"]], "stock_code", "description"
        )
        .agg(
            count("*").alias("total_records"),
            (grouping("description") == 1).alias("whole_code"),
        )
    )
    candidates_df = counts_df.select(
        "stock_code",
        "description",
        when(col("whole_code"), 0)
        .otherwise(col("total_records"))
        .alias("description_records"),
        "total_records",
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        most_frequent_df = (
            union_with_stored_rows(draft, PRODUCT_TABLE, batch_df, ["stock_code"])
            .groupBy("stock_code")
            .agg(
                most_frequent("description", "description_records").alias(
                    "description"
                ),
                F.max("description_records").alias("description_records"),
                F.max("total_records").alias("total_records"),
            )
        )
        draft.upsert(PRODUCT_TABLE, most_frequent_df, ["stock_code"])

    return start_table_sink(
        candidates_df, location, with_cached_batch(process_batch), every, "update"
    )
