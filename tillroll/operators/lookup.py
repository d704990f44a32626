"""Skew-aware joins of a large DataFrame to a lookup table with one row per key.

Spark's AQE skew join optimization isn't enough here. It measures compressed bytes, so it misses
hot keys made up of duplicate rows, and it is skipped when a downstream operator could reuse the
join's partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from tillroll.operators.frames import get_shuffle_partitions
from tillroll.sources.scratch import materialize

# Maximum number of hot keys. Any key beyond this limit has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2000
# Fraction of rows sampled to detect hot keys. Affects only partition balance, never the result.
SAMPLE_FRACTION = 0.01


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute `df.join(lookup_df, keys, how)` for an inner, left, left_semi or left_anti join.

    If `lookup_df` fits the session's broadcast threshold, it is broadcast in full. Otherwise only its
    hot-key rows are broadcast, up to MAX_HOT_KEYS. Rows of `df` with those keys are joined without
    a shuffle, and only the remaining rows are shuffled.

    `lookup_df` should be stored or materialized so that Spark knows its size. Both inputs may be
    scanned multiple times, and their join keys must have the same types.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    hot_hashes = _find_hot_key_hashes(df, keys)
    if not hot_hashes:
        return df.join(lookup_df, keys, how)

    is_hot_key = xxhash64(*keys).isin(hot_hashes)
    hot_joined = df.filter(is_hot_key).join(
        broadcast(lookup_df.filter(is_hot_key)), keys, how
    )
    return hot_joined.unionByName(df.filter(~is_hot_key).join(lookup_df, keys, how))


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize a subset of `df` that includes every match for `batch_df`.

    `batch_df` must have few distinct keys, because their hashes are broadcast to filter a scan of `df`.
    This lets each batch join to a growing table without broadcasting or shuffling the whole table.
    """
    key_hash = xxhash64(*keys)
    batch_hashes = batch_df.select(key_hash.alias("_key_hash")).distinct()
    return materialize(
        df.join(broadcast(batch_hashes), key_hash == col("_key_hash"), "left_semi")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the table's size is within spark.sql.autoBroadcastJoinThreshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys estimated to each fill more than half of an average shuffle partition."""
    sample = df.sample(SAMPLE_FRACTION, seed=1).select(
        xxhash64(*keys).alias("key_hash")
    )
    top_keys = (
        sample.rollup("key_hash").count().orderBy(desc("count")).limit(MAX_HOT_KEYS + 1)
    )
    counts = dict(top_keys.collect())
    rows_per_partition = counts.pop(None, 0) / get_shuffle_partitions(df.sparkSession)
    return [
        key_hash for key_hash, count in counts.items() if 2 * count > rows_per_partition
    ]
