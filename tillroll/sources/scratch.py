"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import SharedPath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folders: dict[str, str] = {}
_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage. Its contents are deleted when the application exits."""
    with _lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _scratch_folders:
            _scratch_folders[checkpoint_dir] = str(
                SharedPath(spark, checkpoint_dir).make_temporary_folder("tillroll")
            )
    return f"{_scratch_folders[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to Parquet and reading it back.

    The result survives executor loss, has no lineage, and has a known size that Spark uses to
    decide whether to broadcast it in a join.
    """
    spark = df.sparkSession
    location = scratch_location(spark, "step")
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
