"""Queries that replay a data directory's tables through the streaming jobs, in several batches with a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.load import LOG_TABLE
from tillroll.sources.scratch import scratch_location
from tillroll.sources.store import Release
from tillroll.sources.tables import read_export_archive, read_feed, read_star_schema
from tillroll.streaming import customers, entities, ingest, monitors, sessions
from tillroll.streaming.replay import replay, replay_exports


def _replay_and_read_table(
    source: DataFrame, job: Callable[..., StreamingQuery], table_name: str
) -> DataFrame:
    location = scratch_location(source.sparkSession, table_name)
    replay(source, job, location)
    return Release(source.sparkSession, location).read(table_name)


def stream_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files as they land in a directory, and return the load log.

    Each file is loaded once, into the same tables the batch loader writes. The log records each
    file's status and its loaded and rejected record counts.
    """
    location = scratch_location(spark, "staging")
    replay_exports(read_export_archive(spark, data_dir), location)
    return Release(spark, location).read(LOG_TABLE).drop("skipped_sheets")


def stream_staging_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each record of the at-least-once feed exactly once, partitioned by day.

    Raw values are preserved. Duplicates are detected by record_id, however late they arrive.
    """
    return _replay_and_read_table(
        read_feed(spark, data_dir), ingest.stage_feed, ingest.FEED_TABLE
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's data-quality counts for each hour of sent_at.

    Counts cancellations, missing customers, negative quantities, unpaid rows and unparseable
    values, so that a faulty producer can be detected within the hour.
    """
    return _replay_and_read_table(
        read_feed(spark, data_dir), monitors.monitor_quality, monitors.QUALITY_TABLE
    )


def stream_hourly_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by sale hour and country, excluding late and misdated sales.

    A sale is included if it was sent within 24 hours of its invoice date. The rest go to a side table.
    """
    hourly_revenue = _replay_and_read_table(
        read_feed(spark, data_dir),
        monitors.track_hourly_revenue,
        monitors.REVENUE_TABLE,
    )
    return hourly_revenue.drop("exact_revenue")


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that the same customer cancels within a day.

    Each pair of a sale and a cancellation of that product up to 24 hours later produces one alert,
    regardless of arrival order.
    """
    return _replay_and_read_table(
        read_feed(spark, data_dir),
        monitors.flag_quick_cancellations,
        monitors.ALERT_TABLE,
    )


def stream_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and total of each invoice in the feed.

    An invoice's lines may arrive days apart; each batch rewrites only the invoices that it changes.
    """
    return _replay_and_read_table(
        read_feed(spark, data_dir), entities.track_invoices, entities.INVOICE_TABLE
    )


def stream_product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent description for each stock code in the feed.

    As in the product dimension, ties go to the description that sorts first, and null counts as a value.
    """
    return _replay_and_read_table(
        read_feed(spark, data_dir), entities.track_descriptions, entities.PRODUCT_TABLE
    )


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's closely spaced invoices into order sessions.

    A gap of more than 30 minutes starts a new session, and a late record can merge two sessions.
    Counting sessions keeps split orders from inflating purchase frequency.
    """
    order_sessions = _replay_and_read_table(
        read_feed(spark, data_dir), sessions.track_sessions, sessions.SESSION_TABLE
    )
    return order_sessions.drop(*sessions.WEEK_COLUMNS)


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort retention table, updated incrementally as the stored invoices are replayed.

    A late-arriving older invoice moves its customer to the earlier cohort, so the result matches
    the batch query regardless of arrival order.
    """
    invoices = read_star_schema(spark, data_dir).invoices
    return _replay_and_read_table(
        invoices, customers.track_retention, customers.RETENTION_TABLE
    )


def stream_rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase, invoice count and spend from stored history plus the feed.

    An invoice that appears in both is counted once.
    """
    location = scratch_location(spark, customers.MEASURES_TABLE)
    customers.seed_measures(read_star_schema(spark, data_dir), location)
    replay(read_feed(spark, data_dir), customers.track_measures, location)
    return Release(spark, location).read(customers.MEASURES_TABLE)
