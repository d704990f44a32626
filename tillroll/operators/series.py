"""Gap filling for daily or monthly time series, whose size is bounded by their date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def fill_gaps(
    df: DataFrame, period_col: str, by: Sequence[str] = (), until: Column | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing integer period after the start of a series.

    Each series ends at `until` if given, otherwise at its own last period.
    """
    period = col(period_col)
    gap_end = lead(period).over(Window.partitionBy(*by).orderBy(period)) - 1
    spans = df.withColumn("_end", coalesce(gap_end, period if until is None else until))
    filled = spans.withColumn("_period", explode(sequence(period, col("_end"))))
    value_cols = [column for column in df.columns if column not in (*by, period_col)]
    is_observed = filled["_period"] == filled[period_col]
    return filled.select(
        *by,
        col("_period").alias(period_col),
        *(when(is_observed, col(name)).otherwise(0).alias(name) for name in value_cols),
    )
