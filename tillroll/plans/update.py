"""Merge feed deliveries into the star schema and refresh the dashboard marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct

from tillroll.functions.money import round_money, total
from tillroll.incremental.merges import merge_deliveries
from tillroll.operators.frames import union_all
from tillroll.plans.marts import CONTROL_COLUMNS, MART_KEYS, publish_marts
from tillroll.sources.store import Release


def update(feed: DataFrame, star_location: str, mart_location: str) -> DataFrame:
    """Merge a feed, rebuild the marts, and report the changes to each mart's published rows and control total.

    One late-arriving invoice can shift every customer's quintile, so the marts are fully rebuilt. If the job
    is interrupted between the merge and the rebuild, the marts are stale and the next run rebuilds them.
    """
    spark = feed.sparkSession
    before = Release(spark, mart_location)
    merge_deliveries(feed, star_location)
    publish_marts(spark, star_location, mart_location)
    after = Release(spark, mart_location)
    return union_all(_changes(name, before, after) for name in CONTROL_COLUMNS)


def _changes(name: str, before: Release, after: Release) -> DataFrame:
    key_columns = MART_KEYS[name]
    control_column = CONTROL_COLUMNS[name]
    current_mart = after.read(name)
    previous_mart = before.read(name) if name in before else current_mart.limit(0)
    joined = previous_mart.select(*key_columns, struct("*").alias("old")).join(
        current_mart.select(*key_columns, struct("*").alias("new")), key_columns, "full"
    )
    old_row, new_row = col("old"), col("new")
    return joined.select(
        lit(name).alias("mart"),
        count(new_row).alias("row_count"),
        count_if(old_row.isNull()).alias("added_rows"),
        count_if(new_row.isNull()).alias("removed_rows"),
        # Struct comparison treats null fields as equal.
        count_if(old_row != new_row).alias("changed_rows"),
        round_money(total(round_money(old_row[control_column]))).alias(
            "previous_total"
        ),
        round_money(total(round_money(new_row[control_column]))).alias("control_total"),
    )
