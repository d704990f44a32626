"""Load a folder of export files into the staging table, where all columns are strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, when

from tillroll.schemas import STAGING, STAGING_COLUMNS, STAGING_TABLE, require_schema
from tillroll.session import run_concurrently, configured
from tillroll.sources.exports import (
    BAD_HEADER,
    BAD_RECORD,
    HIDDEN_NAME,
    MISSING_HEADER,
    SKIPPED_SHEET,
    ExportFolder,
)
from tillroll.sources.store import Draft, publishing

REJECTED_TABLE = "rejected_exports"
LOG_TABLE = "load_log"

# By default a task reads at most 32 files, however small, which would leave staging with many small files.
_READ_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def append_exports(
    draft: Draft, folder: ExportFolder, file_names: Sequence[str] | None = None
) -> None:
    """Append the given files (default: all) to the staging, rejects and load log tables, reading each file once."""
    reason = col("reason")
    is_valid = reason.isNull() & ~col("is_header")
    with configured(draft.spark, _READ_SETTINGS):
        records = folder.read(file_names)
        require_schema(STAGING_TABLE, records, STAGING)
        written_records = draft.append_split(
            records, {STAGING_TABLE: (is_valid, STAGING_COLUMNS)}
        )
    rejects = written_records.filter(reason.isNotNull()).select(
        "file_name", "reason", "is_header", "record"
    )
    is_file_rejected = bool_or(reason.isin(MISSING_HEADER, BAD_HEADER, HIDDEN_NAME))
    load_log = written_records.groupBy("file_name").agg(
        when(is_file_rejected, "rejected").otherwise("loaded").alias("status"),
        count_if(is_valid).alias("loaded_records"),
        count_if(reason == BAD_RECORD).alias("rejected_records"),
        count_if(reason == SKIPPED_SHEET).alias("skipped_sheets"),
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(REJECTED_TABLE, folder.with_true_names(rejects)),
        lambda: draft.append(LOG_TABLE, folder.with_true_names(load_log)),
    )


def write_staging(draft: Draft, export_folder: str) -> None:
    """Overwrite the staging, rejects and load log tables from the folder's current contents."""
    draft.drop(STAGING_TABLE, REJECTED_TABLE, LOG_TABLE)
    append_exports(draft, ExportFolder(draft.spark, export_folder))


def load(spark: SparkSession, export_folder: str, staging_location: str) -> DataFrame:
    """Atomically overwrite the staging table with the folder's records and return it."""
    with publishing(spark, staging_location) as draft:
        write_staging(draft, export_folder)
    return draft.read(STAGING_TABLE)
