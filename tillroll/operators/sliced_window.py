"""Ordered window functions for keys with too many rows for a single task.

Each key's rows are split into slices: contiguous ranges of the sort order, such as months. A function is
evaluated within each slice, then combined with a second window over one summary row per slice.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, max_by, min_by, struct, when

_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


class SlicedFunction(NamedTuple):
    """A window function decomposed into per-slice and cross-slice steps.

    `inside` evaluates it within a slice, `summary` aggregates each slice, `across` applies a window
    over those aggregates, and `combine` merges the `inside` and `across` results.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def running_sum(value: Column) -> SlicedFunction:
    """Return the cumulative sum of a non-null column, including the current row."""
    return SlicedFunction(
        inside=lambda window: F.sum(value).over(
            window.rowsBetween(*_THROUGH_CURRENT_ROW)
        ),
        summary=lambda order: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_BEFORE_CURRENT_ROW)
        ),
        combine=lambda slice_sum, preceding_sum: slice_sum
        + coalesce(preceding_sum, lit(0)),
    )


def key_total(value: Column) -> SlicedFunction:
    """Return the sum of a column over all rows with the same key."""
    return SlicedFunction(
        inside=lambda window: lit(None),
        summary=lambda order: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )


def lag(value: Column) -> SlicedFunction:
    """Return the previous row's value (LAG) of a non-null column."""
    return SlicedFunction(
        inside=lambda window: F.lag(value).over(window),
        summary=lambda order: max_by(value, order),
        across=lambda summary, window: F.lag(summary).over(window),
    )


def lead(value: Column) -> SlicedFunction:
    """Return the next row's value (LEAD) of a non-null column."""
    return SlicedFunction(
        inside=lambda window: F.lead(value).over(window),
        summary=lambda order: min_by(value, order),
        across=lambda summary, window: F.lead(summary).over(window),
    )


def last_non_null(value: Column) -> SlicedFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SlicedFunction(
        inside=lambda window: last(value, True).over(
            window.rowsBetween(*_THROUGH_CURRENT_ROW)
        ),
        summary=lambda order: max_by(value, when(value.isNotNull(), order)),
        across=lambda summary, window: last(summary, True).over(
            window.rowsBetween(*_BEFORE_CURRENT_ROW)
        ),
    )


def over_slices(
    rows: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order: Sequence[str],
    **functions: SlicedFunction,
) -> DataFrame:
    """Add a named column for each of `functions`, evaluated OVER (PARTITION BY keys ORDER BY order).

    `order` is ascending and must be unique within a key, and `slice_by` must be non-decreasing in that order.
    `keys` and `slice_by` must be non-null. `rows` is scanned twice.
    """
    sliced_df = rows.withColumn("_cut", slice_by)
    slice_window = Window.partitionBy(*keys, "_cut").orderBy(*order)
    cross_slice_window = Window.partitionBy(*keys).orderBy("_cut")
    named_functions = functions.items()
    cross_slice_df = (
        sliced_df.groupBy(*keys, "_cut")
        .agg(
            *(
                func.summary(struct(*order)).alias(name)
                for name, func in named_functions
            )
        )
        .select(
            *keys,
            "_cut",
            *(
                func.across(col(name), cross_slice_window).alias(f"_{name}")
                for name, func in named_functions
            ),
        )
    )
    return (
        sliced_df.withColumns(
            {name: func.inside(slice_window) for name, func in named_functions}
        )
        .join(cross_slice_df, [*keys, "_cut"])
        .select(
            *rows.columns,
            *(
                func.combine(col(name), col(f"_{name}")).alias(name)
                for name, func in named_functions
            ),
        )
    )
