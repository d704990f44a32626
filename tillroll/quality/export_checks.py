"""Pre-load checks on the raw export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2

from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize


def repeated_exports(files: DataFrame) -> DataFrame:
    """Find byte-identical duplicate files among (file_name, content) rows.

    The file whose name sorts first is treated as the original and is not reported.
    Contents are read once and never shuffled; files are compared by their SHA-256 digests.
    """
    digests = materialize(
        files.select(
            "file_name",
            sha2("content", 256).alias("digest"),
            octet_length("content").cast("long").alias("file_bytes"),
        )
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("file_name").alias("same_as"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        lookup(digests, materialize(duplicate_groups), ["digest"])
        .filter(col("file_name") != col("same_as"))
        .select("file_name", "same_as", "copies", "file_bytes")
    )
