"""Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.csv_records import file_name

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# By default Spark ignores files over a week older than the newest it has seen, and a file moved into an
# inbox keeps its modification time. A maxFileAge of 10,000 years effectively disables that check.
_UNLIMITED_FILE_AGE = "3650000d"


def read_deliveries(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream the Parquet files that land in `inbox` or its subdirectories, using the given schema."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger
    ).parquet(inbox)


def read_file_names(
    spark: SparkSession, inbox: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream the file_name of each file that lands in `inbox`, without reading its content."""
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return (
        reader.schema(_BINARY_FILE_SCHEMA)
        .load(inbox)
        .select(file_name().alias("file_name"))
    )
