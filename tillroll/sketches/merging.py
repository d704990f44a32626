"""Two-stage aggregation for merging sketches.

Each scan task builds its own sketch per group. A single-stage merge would send up to a million
sketches for the home country to one task, so they are first merged per bundle of tasks.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import floor, spark_partition_id

TASKS_PER_BUNDLE = 512


def group_for_partial_merge(rows: DataFrame, *groups: Column | str) -> GroupedData:
    """Group by `groups` and task bundle. For the final merge, regroup the result by `groups` alone."""
    return rows.groupBy(
        *groups, floor(spark_partition_id() / TASKS_PER_BUNDLE).alias("bundle")
    )
