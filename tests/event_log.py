"""Read per-task shuffle metrics from the Spark event log to measure a query's skew."""

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

# Query plan events are by far the largest, and no test reads them.
_UNUSED_EVENTS = (
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)
_FLUSH_TIMEOUT_SECONDS = 60


def get_event_log_config(log_dir: Path) -> dict[str, str]:
    """Return the Spark config for writing a single uncompressed event log to `log_dir`."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(_UNUSED_EVENTS),
    }


def get_shuffle_read_counts(
    spark: SparkSession, log_dir: Path, action: Callable[[], None]
) -> list[list[int]]:
    """Run `action` and return the number of shuffle records read by each task, grouped by stage."""
    (log_path,) = log_dir.glob("[!.]*")
    start_offset = _get_flushed_log_size(spark, log_path)
    action()
    end_offset = _get_flushed_log_size(spark, log_path)
    counts_by_stage = defaultdict(list)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for event in map(
            json.loads, log_file.read(end_offset - start_offset).splitlines()
        ):
            if "Task Metrics" in event:
                read_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
                counts_by_stage[event["Stage ID"]].append(
                    read_metrics["Total Records Read"]
                )
    return list(counts_by_stage.values())


def _get_flushed_log_size(spark: SparkSession, log_path: Path) -> int:
    """Return the log size in bytes, covering all events emitted before this call.

    Events are written asynchronously, so this runs a marker job and waits for it to appear in the log.
    """
    marker = uuid.uuid4().hex
    start_offset = log_path.stat().st_size
    spark.sparkContext.setJobDescription(marker)
    spark.range(0, 1, 1, 1).collect()
    spark.sparkContext.setJobDescription(None)
    deadline = time.monotonic() + _FLUSH_TIMEOUT_SECONDS
    with log_path.open("rb") as log_file:
        while time.monotonic() < deadline:
            log_file.seek(start_offset)
            before_marker, found_marker, _ = log_file.read().partition(marker.encode())
            if found_marker:
                return start_offset + before_marker.rfind(b"\n") + 1
            time.sleep(0.05)
    raise TimeoutError("the event log has not caught up")
