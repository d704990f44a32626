"""Inner join for keys that are heavily skewed on one or both sides.

Each key's join matrix is partitioned into cells of bounded size that are distributed across tasks
(Okcan and Riedewald, SIGMOD 2011). Rows with unmatched keys are filtered out before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

ROWS_PER_CELL = 1000


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Compute `left.join(right, keys)`, salting both sides to handle skew.

    Neither input should contain duplicate rows. Both are scanned multiple times.
    """

    def count_salt_buckets(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / rows_per_cell).alias(salt_col))

    grid_sizes = materialize(
        count_salt_buckets(left, "_left").join(
            count_salt_buckets(right, "_right"), list(keys)
        )
    )

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(salt_col)).alias(salt_col)
        other_salts = explode(sequence(lit(0), col(other_salt_col) - 1)).alias(
            other_salt_col
        )
        return lookup(df, grid_sizes, keys).select(*df.columns, salt, other_salts)

    joined = add_salts(left, "_left", "_right").join(
        add_salts(right, "_right", "_left"), [*keys, "_left", "_right"]
    )
    return joined.drop("_left", "_right")
