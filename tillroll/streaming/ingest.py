"""Streaming ingestion into staging, from a directory of exports or from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.lookup import prefilter_by_keys
from tillroll.plans.load import LOG_TABLE, append_exports
from tillroll.schemas import STAGING_COLUMNS
from tillroll.sources.exports import ExportFolder
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Draft
from tillroll.streaming.sink import start_table_sink
from tillroll.streaming.sources import read_file_names

FEED_TABLE = "staged_feed"

EXPORTS_PER_BATCH = 5000


def load_exports(
    spark: SparkSession,
    input_dir: str,
    location: str,
    every: str | None = None,
    files_per_batch: int = EXPORTS_PER_BATCH,
) -> StreamingQuery:
    """Load each export that lands in `input_dir` once, into the same tables as the batch loader.

    Files must be added atomically, by renaming. File names already in the load log are skipped.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        folder = ExportFolder(draft.spark, input_dir)

        def find_unloaded_names(names_df: DataFrame) -> set[str]:
            names_df = names_df.withColumn("stored_name", col("file_name"))
            if LOG_TABLE in draft:
                names_df = materialize(folder.with_true_names(names_df))
                logged_df = prefilter_by_keys(
                    draft.read(LOG_TABLE).select("file_name"), names_df, ["file_name"]
                )
                names_df = names_df.join(logged_df, "file_name", "left_anti")
            return set(names_df.toArrow()["stored_name"].to_pylist())

        pending_names = find_unloaded_names(batch_df)
        # The file source never reports empty or hidden files, so look for them once the stream has caught up.
        if batch_df.count() < files_per_batch:
            unseen_df = materialize(folder.unseen_names())
            if not unseen_df.isEmpty():
                pending_names.update(
                    folder.passed_over(find_unloaded_names(unseen_df) - pending_names)
                )
        append_exports(draft, folder, sorted(pending_names))

    # The stream emits only file names, at most `files_per_batch` per micro-batch; tasks read the contents.
    return start_table_sink(
        read_file_names(spark, input_dir, files_per_batch),
        location,
        process_batch,
        every,
    )


def stage_feed(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated feed records to a table partitioned by sent_date.

    A redelivered record has the same sent_at, so duplicates are detected by reading only the
    partitions for the batch's dates. The stream is stateless, however late a duplicate arrives.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_df = batch_df.distinct()
        if FEED_TABLE in draft:
            # Distinct dates are few enough to collect, and filtering on them enables partition pruning.
            sent_dates = [
                row.sent_date
                for row in batch_df.select("sent_date").distinct().collect()
            ]
            staged_df = draft.read(FEED_TABLE).filter(col("sent_date").isin(sent_dates))
            new_df = new_df.join(staged_df, "record_id", "left_anti")
        draft.append(FEED_TABLE, new_df.hint("rebalance", "sent_date"), ["sent_date"])

    sent_date = col("sent_at").cast("date").alias("sent_date")
    records_df = feed.select("record_id", "sent_at", sent_date, *STAGING_COLUMNS)
    return start_table_sink(records_df, location, process_batch, every)
