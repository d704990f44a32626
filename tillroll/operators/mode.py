"""Mode (most frequent value) per key, with deterministic tie-breaking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def most_frequent(value_col: str, count_col: str, null_can_win: bool = True) -> Column:
    """Return an aggregate expression that selects the value with the highest count.

    Ties go to the smallest value, with nulls last. If `null_can_win` is False, the result is null
    only when there are no non-null values.
    """
    negated_count = -col(count_col)
    is_null = isnull(value_col)
    primary_sort, secondary_sort = (
        (negated_count, is_null) if null_can_win else (is_null, negated_count)
    )
    return F.min(
        struct(primary_sort.alias("first"), secondary_sort.alias("second"), value_col)
    )[value_col]


def mode_per_key(
    df: DataFrame, key_col: str, value_col: str, null_can_win: bool = True
) -> DataFrame:
    """Return the most frequent value for each non-null key.

    Both steps use partial aggregation before the shuffle. Unlike the built-in `mode`, this avoids
    collecting a hot key, or a key with many distinct values, in a single task.
    """
    value_counts = (
        df.filter(col(key_col).isNotNull()).groupBy(key_col, value_col).count()
    )
    return value_counts.groupBy(key_col).agg(
        most_frequent(value_col, "count", null_can_win).alias(value_col)
    )
