"""As-of join that matches each row to the latest event at or before it, without a per-key cross product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, struct

from tillroll.functions.periods import month_index
from tillroll.operators.lookup import lookup
from tillroll.operators.sliced_window import last_non_null, over_slices
from tillroll.sources.scratch import materialize


def asof_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str, into: str
) -> DataFrame:
    """Add the latest event with matching keys at or before each row's time as the struct column `into`.

    The struct holds the event's time and other non-key columns, and is null if no event matches. Ties
    on time are broken by the greatest struct. Keys and times must not be null. `df` is read
    several times.

    Both sides are reduced to a single timeline with one row per key and time, which is forward-filled in
    monthly slices. A task thus sees at most one month of a key's distinct times, regardless of skew.
    """
    value_cols = [
        column for column in events.columns if column not in (*keys, time_col)
    ]
    candidates = lookup(
        events, materialize(df.select(*keys).distinct()), keys, "left_semi"
    )
    timeline = (
        candidates.select(
            *keys, time_col, struct(time_col, *value_cols).alias("_event")
        )
        .unionByName(df.select(*keys, time_col), allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(
            F.max("_event").alias("_event"), bool_or(isnull("_event")).alias("_probed")
        )
    )
    forward_filled = over_slices(
        materialize(timeline),
        keys,
        month_index(time_col),
        [time_col],
        **{into: last_non_null(col("_event"))}
    )
    matches = materialize(
        forward_filled.filter("_probed").select(*keys, time_col, into)
    )
    return lookup(df, matches, [*keys, time_col], "left")
