"""Exact global row numbers and quantile buckets, without a single-partition window.

Rows are materialized once with their partition ID and position in the partition. Partition row counts
give each partition an offset, and the row number is offset plus position. Positions are read from
the materialized table, so task retries cannot change the numbering.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
)

from tillroll.sources.scratch import materialize

SLICE = "_slice"
POSITION = "_position"


def range_partition(df: DataFrame, order: Sequence[Column | str] = ()) -> DataFrame:
    """Materialize `df` with SLICE (partition ID) and POSITION columns, both ascending in `order`.

    Each partition holds a range of the sort key. End `order` with a unique column so that large
    groups of ties are also split across partitions.
    """
    sorted_df = df.orderBy(*order) if order else df
    position_cols = {
        SLICE: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _compute_offsets(partitioned_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the position-to-row-number offset per group and partition, along with the group's `_size`.

    Group columns come first in the sort order, so the result has at most (partitions + groups) rows.
    """
    group_window = Window.partitionBy(*groups)
    preceding_rows = F.sum("_rows").over(group_window.orderBy(SLICE)) - col("_rows")
    return (
        partitioned_df.groupBy(*groups, SLICE)
        .agg(count("*").alias("_rows"), F.min(POSITION).alias("_first"))
        .select(
            *groups,
            SLICE,
            (preceding_rows - col("_first") + 1).alias("_offset"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )


def _number_rows(
    partitioned_df: DataFrame, output_col: str, groups: Sequence[str], few_groups: bool
) -> DataFrame:
    """Assign 1-based row numbers within each group.

    With `few_groups`, the offsets table has about one row per partition and is broadcast. Otherwise
    it is materialized so that Spark can choose the join strategy from its size.
    """
    offsets = _compute_offsets(partitioned_df, groups)
    joined = partitioned_df.join(
        broadcast(offsets) if few_groups else materialize(offsets), [*groups, SLICE]
    )
    return joined.withColumn(output_col, col(POSITION) + col("_offset"))


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str] = (),
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ROW_NUMBER() OVER (PARTITION BY groups ORDER BY order). If both are empty, `df` is not shuffled."""
    partitioned_df = range_partition(df, [*groups, *order])
    return _number_rows(
        partitioned_df, output_col, groups, few_groups=not groups
    ).select(*df.columns, output_col)


def ntile(row_number: Column, row_count: Column, num_tiles: int) -> Column:
    """Compute SQL NTILE from a row number and row count. Tile sizes differ by at most one, larger tiles first."""
    base_size = call_function("div", row_count, lit(num_tiles))
    num_large_tiles = row_count % num_tiles
    tile_index = when(
        row_number <= num_large_tiles * (base_size + 1),
        call_function("div", row_number - 1, base_size + 1),
    ).otherwise(
        call_function(
            "div", row_number - 1 - num_large_tiles, greatest(base_size, lit(1))
        )
    )
    return (tile_index + 1).cast("int")


def with_tiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    key: str,
    num_tiles: int,
    periods: Sequence[str] = (),
) -> DataFrame:
    """Add NTILE(num_tiles) OVER (PARTITION BY periods ORDER BY measure, key) for each named numeric measure.

    All measures and periods share one distributed sort. `periods` must be non-null, low-cardinality
    calendar columns, and `key` must be unique within a period.
    """
    stacked = df.select(
        "*", posexplode(array(*measures.values())).alias("_measure", "_value")
    )
    groups = [*periods, "_measure"]
    ranked = _number_rows(
        range_partition(stacked, [*groups, "_value", key]),
        "_number",
        groups,
        few_groups=True,
    )
    tiled = ranked.withColumn("_tile", ntile(col("_number"), col("_size"), num_tiles))
    return tiled.groupBy(*df.columns).agg(
        *(
            F.max(when(col("_measure") == index, col("_tile"))).alias(name)
            for index, name in enumerate(measures)
        )
    )
