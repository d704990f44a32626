"""Queries that merge a data directory's feed into scratch copies of its stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.incremental import merges, restatement
from tillroll.operators.frames import union_all
from tillroll.schemas import STAR_TABLES
from tillroll.session import run_concurrently
from tillroll.sources.scratch import scratch_location
from tillroll.sources.store import publishing
from tillroll.sources.tables import publish_scratch_copy, read_feed, read_star_schema


def upsert_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into products and customers, and return both with each key's merge action.

    Each key takes its most frequent value in the feed. Nulls never overwrite stored values, no rows
    are deleted, and the merge is idempotent.
    """
    table_names = ("products", "customers")
    feed = read_feed(spark, data_dir)
    with publishing(
        spark, publish_scratch_copy(spark, data_dir, *table_names)
    ) as draft:
        run_concurrently(
            spark,
            lambda: merges.merge_products(draft, feed),
            lambda: merges.merge_customers(draft, feed),
        )
    return union_all(
        merges.read_with_merge_actions(draft, name)
        .select(lit(name), "*")
        .toDF("table_name", "key_value", "attribute", "action")
        for name in table_names
    )


def merge_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the invoices table, and return each invoice with its merge action.

    A late-arriving record can give a stored invoice an earlier date or a different customer, following
    the same rules as the migration.
    """
    with publishing(spark, publish_scratch_copy(spark, data_dir, "invoices")) as draft:
        merges.merge_invoices(draft, read_feed(spark, data_dir))
    return merges.read_with_merge_actions(draft, "invoices")


def append_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's sales to the fact table exactly once, and return the new lines.

    line_id continues from the stored maximum in record_id order. Stored lines are not
    rewritten.
    """
    with publishing(
        spark, publish_scratch_copy(spark, data_dir, "invoice_lines")
    ) as draft:
        return merges.append_lines(draft, read_feed(spark, data_dir))


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into all four star tables in one release, and count the changed rows in each.

    To preserve referential integrity, records with an oversized key are quarantined and sales of
    undated invoices stay pending.
    """
    location = publish_scratch_copy(spark, data_dir, *STAR_TABLES)
    return merges.merge_deliveries(read_feed(spark, data_dir), location)


def restate_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly revenue, merge the feed into it, and report how closed months change.

    A batch can add lines to a month or move a whole invoice to an earlier one. Unaffected months
    are not rewritten.
    """
    star = read_star_schema(spark, data_dir)
    location = scratch_location(spark, "revenue")
    restatement.publish_monthly_baseline(star, location)
    return restatement.restate(star, read_feed(spark, data_dir), location)
