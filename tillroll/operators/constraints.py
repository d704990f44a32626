"""Checks for database-style integrity constraints. Each check returns its violations."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tillroll.functions.rules import all_not_null
from tillroll.operators.value_pairs import count_value_pair_modes


class FunctionalDependency(NamedTuple):
    """A constraint that the `determinant` columns uniquely determine the `dependent` columns."""

    determinant: Sequence[str]
    dependent: Sequence[str]


def _row_count() -> Column:
    return count("*").alias("row_count")


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return key values that appear in more than one row. Nulls are treated as equal."""
    return df.groupBy(*key_cols).agg(_row_count()).filter(col("row_count") > 1)


def find_primary_key_violations(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return key values that are duplicated or contain a null, with their row count and any `aggregates`."""
    key_counts = df.groupBy(*key_cols).agg(_row_count(), *aggregates)
    return key_counts.filter((col("row_count") > 1) | ~all_not_null(*key_cols))


def count_serial_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Count null and excess duplicate rows of an integer key, per bitmap bucket that has any.

    Exact like `find_primary_key_violations`, but a dense key is shuffled as one bit per row.
    """
    bitmap = bitmap_construct_agg(bitmap_bit_position(key))
    buckets = df.groupBy(bitmap_bucket_number(key).alias("block"))
    violation_counts = buckets.agg(
        (count("*") - bitmap_count(bitmap)).alias("row_count")
    )
    return violation_counts.filter(col("row_count") > 0)


def count_nulls(
    df: DataFrame, required_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count null values per required column and group."""
    null_cols = array_compact(
        array(*(when(isnull(name), name) for name in required_cols))
    )
    violations = df.filter(~all_not_null(*required_cols)).select(
        explode(null_cols).alias("column_name"), *by
    )
    return violations.groupBy("column_name", *by).agg(_row_count())


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return non-null foreign key values missing from the parent, with their row counts."""
    key_counts = child.filter(all_not_null(key)).groupBy(key).agg(_row_count())
    return key_counts.join(parent.select(key), key, "left_anti").withColumnRenamed(
        key, "missing_value"
    )


def count_key_usage(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Count `parent_rows` and `child_rows` per key value.

    This checks both a primary key and the foreign key that references it in a single shuffle.
    """
    tagged_keys = parent.select(key, lit(True).alias("in_parent")).unionByName(
        child.select(key, lit(False).alias("in_parent"))
    )
    return tagged_keys.groupBy(key).agg(
        count_if("in_parent").alias("parent_rows"),
        count_if(~col("in_parent")).alias("child_rows"),
    )


def find_dependency_violations(
    df: DataFrame, rules: Mapping[str, FunctionalDependency]
) -> DataFrame:
    """Return determinants with more than one dependent value, checking all rules in one scan.

    The determinant's fields are returned as strings in key_1, key_2 and so on. Rows with a null in the
    determinant are skipped; a null dependent counts as a distinct value.
    """
    key_cols = [
        f"key_{n + 1}"
        for n in range(max(len(rule.determinant) for rule in rules.values()))
    ]
    value_cols = [
        f"value_{n + 1}"
        for n in range(max(len(rule.dependent) for rule in rules.values()))
    ]

    def pad_columns(columns: Sequence[str], aliases: Sequence[str]) -> list[Column]:
        fields = [*map(col, columns), *[lit(None)] * (len(aliases) - len(columns))]
        return [
            field.cast("string").alias(name) for field, name in zip(fields, aliases)
        ]

    rule_structs = [
        struct(
            when(all_not_null(*rule.determinant), name).alias("rule_name"),
            *pad_columns(rule.determinant, key_cols),
            *pad_columns(rule.dependent, value_cols),
        )
        for name, rule in rules.items()
    ]
    return (
        df.select(inline(array(*rule_structs)))
        .filter(all_not_null("rule_name"))
        .groupBy("rule_name", *key_cols, *value_cols)
        .agg(_row_count())
        .groupBy("rule_name", *key_cols)
        .agg(count("*").alias("distinct_values"), F.sum("row_count").alias("row_count"))
        .filter(col("distinct_values") > 1)
    )


def measure_dependency_strengths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the approximate functional dependency between each ordered pair of string columns.

    `rows_to_remove` is the minimum number of rows to delete for the dependency to hold: for each
    determinant value, all rows except those with its most frequent dependent value. Runs fastest when
    the last of `columns` has low cardinality.
    """
    # Add a zero-count placeholder row per column so that columns without values still appear in the result.
    placeholders = df.sparkSession.range(0, len(columns), 1, 1).select(
        col("id").cast("int").alias("determinant"),
        lit(0).alias("key_rows"),
        lit([0] * len(columns)).alias("commonest"),
    )
    violation_count = col("key_rows") - col("agreeing")
    column_names = lit(list(columns))
    return (
        count_value_pair_modes(df, columns)
        .unionByName(placeholders, allowMissingColumns=True)
        .select("*", posexplode("commonest").alias("dependent", "agreeing"))
        .filter(col("determinant") != col("dependent"))
        .groupBy("determinant", "dependent")
        .agg(
            count("key").alias("key_count"),
            count_if(violation_count > 0).alias("violating_keys"),
            F.sum(violation_count).alias("rows_to_remove"),
        )
        .withColumns(
            {side: column_names[col(side)] for side in ("determinant", "dependent")}
        )
    )
