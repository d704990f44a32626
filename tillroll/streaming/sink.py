"""A foreachBatch sink that applies micro-batches to published tables exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.periods import week_index
from tillroll.operators.frames import filter_by_keys
from tillroll.session import configured
from tillroll.sources.files import SharedPath
from tillroll.sources.store import Draft

BatchHandler = Callable[[Draft, DataFrame], None]

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, a stream-stream join uses one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Renames on a mounted disk are already atomic. The default manager spawns a process for each rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Spark disables adaptive query execution for stateful streams, but joins in the batch handler need it.
_MERGE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

# Metadata keys in each release's notes: the ID of the query that wrote it and the last committed batch ID.
_STREAM_ID = "stream_id"
_LAST_BATCH = "last_batch"


class CheckpointMismatch(RuntimeError):
    """The tables were written by a stream whose checkpoint has since been lost or replaced."""


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate a stream by record_id. Filter first so that only relevant IDs are kept in state."""
    return records.dropDuplicates(["record_id"])


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Eagerly cache `rows` for the duration of the block, which gives joins accurate size statistics."""
    rows.persist()
    try:
        rows.count()
        yield
    finally:
        rows.unpersist()


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache its batch, so that reusing the batch doesn't rerun stateful operators."""

    def cached_handler(draft: Draft, batch: DataFrame) -> None:
        with cached(batch):
            handler(draft, batch)

    return cached_handler


def make_upsert_handler(table_name: str, *key_columns: str) -> BatchHandler:
    """Return an upsert handler for a stream that emits the current value of each changed key."""
    return lambda draft, updates: draft.upsert(table_name, updates, key_columns)


def start_table_sink(
    stream: DataFrame,
    location: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each batch to the tables at `location`, which also holds the checkpoint.

    A batch's changes and its ID are published atomically in one release. This makes writes idempotent:
    a batch that Spark retries after a crash is skipped if it was already committed.

    If `every` is a trigger interval, such as "1 minute", the query runs until stopped. Otherwise it
    processes the available data and terminates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        draft = Draft(spark, location)
        _claim_tables_for_stream(
            draft, spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        if batch_id <= draft.notes.get(_LAST_BATCH, -1):
            # Already committed, but the batch must still be evaluated for the state store to advance.
            batch.write.format("noop").mode("append").save()
            return
        with configured(spark, _MERGE_SETTINGS):
            handler(draft, batch)
        draft.notes[_LAST_BATCH] = batch_id
        draft.publish()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    checkpoint = SharedPath(stream.sparkSession, location) / "_checkpoint"
    settings = _STATE_SETTINGS | (
        _MOUNTED_DISK_SETTINGS if checkpoint.is_mounted() else {}
    )
    with configured(stream.sparkSession, settings):
        return writer.option("checkpointLocation", str(checkpoint)).start()


def _claim_tables_for_stream(draft: Draft, stream_id: str) -> None:
    """Record this stream as the tables' owner, or raise if another stream already owns them.

    A new checkpoint restarts batch IDs at 0, so its batches would be mistaken for retries and skipped.
    """
    if draft.notes.setdefault(_STREAM_ID, stream_id) != stream_id:
        raise CheckpointMismatch(
            f"restore the checkpoint of {draft.root}, or start at a new location"
        )


def union_with_stored_rows(
    draft: Draft,
    table_name: str,
    partial_results: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Union a batch's partial results with the stored rows for the same keys, ready for re-aggregation."""
    if table_name not in draft:
        return partial_results
    stored_rows = filter_by_keys(
        draft.read(table_name),
        partial_results.select(*key_columns).distinct(),
        key_columns,
        "left_semi",
    )
    return partial_results.unionByName(stored_rows.select(*partial_results.columns))


def weeks_between(rows: DataFrame, start: Column, end: Column) -> Column:
    """Return the weeks that overlap any row's span, as a literal array for partition pruning.

    The size of the collected array is bounded by the date range, not the row count.
    """
    weeks = (
        rows.select(explode(sequence(week_index(start), week_index(end))))
        .distinct()
        .collect()
    )
    return expr(f"array({', '.join(str(week) for (week,) in weeks)})").cast(
        "array<int>"
    )
