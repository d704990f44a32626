"""Replay a table through a streaming job to backfill its output tables or test restart recovery."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    width_bucket,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.frames import get_shuffle_partitions
from tillroll.plans.load import LOG_TABLE, load
from tillroll.session import configured
from tillroll.sources.exports import unpack_archive
from tillroll.sources.files import SharedPath
from tillroll.sources.scratch import scratch_location
from tillroll.sources.store import Release
from tillroll.streaming.ingest import EXPORTS_PER_BATCH, load_exports
from tillroll.streaming.sources import read_deliveries

# A replay splits its rows or files into this many deliveries.
NUM_DELIVERIES = 3
IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"

# Spark doesn't coalesce small state partitions, so a replay scales the partition count to its row count.
_ROWS_PER_STATE_PARTITION = 50_000

# On a mounted disk, listing a batch's files on the driver is faster than launching a task per file.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(EXPORTS_PER_BATCH)
}


def replay(
    source: DataFrame, job: Callable[..., StreamingQuery], location: str
) -> None:
    """Replay a table through `job(stream, location, every)` as several deliveries, in storage order."""
    spark = source.sparkSession
    replay_dir = SharedPath(spark, scratch_location(spark, "replay"))
    pending_dir = replay_dir / "waiting"
    inbox = replay_dir / "inbox"
    row_count = source.count()
    source.withColumn("delivery", _delivery_index(source, row_count)).write.partitionBy(
        "delivery"
    ).parquet(str(pending_dir))

    def deliver(index: int) -> None:
        partition_dir = pending_dir / f"delivery={index}"
        if not partition_dir.exists():
            source.limit(0).write.parquet(str(partition_dir))
        partition_dir.move_to(inbox / str(index))

    def start_query() -> StreamingQuery:
        num_partitions = min(
            get_shuffle_partitions(spark), row_count // _ROWS_PER_STATE_PARTITION + 2
        )
        with configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            return job(
                read_deliveries(spark, str(inbox), source.schema),
                location,
                IMMEDIATE_TRIGGER_INTERVAL,
            )

    inbox.make_folder()
    _run_with_restart(
        start_query, [partial(deliver, index) for index in range(NUM_DELIVERIES)]
    )


def replay_exports(archive: DataFrame, location: str) -> None:
    """Write (file_name, content) rows as files in several deliveries, running the loader after each."""
    spark = archive.sparkSession
    inbox = scratch_location(spark, "exports")
    hash_bucket = width_bucket(
        F.hash("file_name"), lit(-(2**31)), lit(2**31), NUM_DELIVERIES
    )
    with configured(
        spark, _MOUNTED_DISK_SETTINGS if SharedPath(spark, inbox).is_mounted() else {}
    ):
        for bucket_id in range(1, NUM_DELIVERIES + 1):
            unpack_archive(archive.filter(hash_bucket == bucket_id), inbox)
            load_exports(spark, inbox, location).awaitTermination()
    if LOG_TABLE not in Release(spark, location):
        # No files arrived, so no micro-batch created the tables.
        load(spark, inbox, location)


def _delivery_index(source: DataFrame, rows: int) -> Column:
    """Return each row's delivery index from its scan position, assuming equally sized input partitions."""
    num_partitions = max(source.rdd.getNumPartitions(), 1)
    # The lower 33 bits of this ID hold the row's offset within its partition.
    row_offset = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    relative_position = spark_partition_id() / num_partitions + row_offset / max(
        rows, 1
    )
    return least(floor(relative_position * NUM_DELIVERIES), lit(NUM_DELIVERIES - 1))


def _run_with_restart(
    start: Callable[[], StreamingQuery], deliveries: Sequence[Callable[[], None]]
) -> None:
    """Process each delivery as a micro-batch, stopping and restarting the query after the first."""
    for run_deliveries in (deliveries[:1], deliveries[1:]):
        query = start()
        try:
            for deliver in run_deliveries:
                deliver()
                query.processAllAvailable()
        finally:
            query.stop()
