"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillroll.session import configured

# Aggregating this many rows with distinct keys uses a few hundred megabytes per task.
ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the table_name and row_count of each table, for job reconciliation."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def filter_by_keys(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Filter `rows` with a null-safe "left_semi" or "left_anti" join on `key`."""
    keys_df = other_df.select(*(col(name).alias(f"_other_{name}") for name in key))
    return rows.join(
        keys_df, [col(name).eqNullSafe(col(f"_other_{name}")) for name in key], how
    )


def ensure_parallelism(df: DataFrame, *by: str) -> DataFrame:
    """Repartition across all cores if `df` has too few partitions for expensive per-row work.

    Rows with the same `by` values go to the same partition. A large table already has more
    partitions than cores and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *by)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def size_tasks_for(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that gives scans and shuffles at least one task per ROWS_PER_TASK input rows.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory needed to aggregate on
    high-cardinality keys. Only actions that run inside the `with` block are affected.
    """
    spark = rows.sparkSession
    num_tasks = rows.count() // ROWS_PER_TASK + 1
    shuffle_partitions = get_shuffle_partitions(spark)
    if num_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return configured(spark, {})
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(max(num_tasks, shuffle_partitions)),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    return configured(spark, settings)
