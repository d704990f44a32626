"""Profiles of raw staging data: column statistics, functional dependencies and description variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, levenshtein, lit, posexplode, when

from tillroll.functions.money import total
from tillroll.functions.rules import (
    first_matching_label,
    all_not_null,
    is_non_cancelled,
)
from tillroll.functions.text import fold
from tillroll.operators.constraints import measure_dependency_strengths
from tillroll.operators.frames import ensure_parallelism
from tillroll.operators.lookup import lookup
from tillroll.operators.mode import most_frequent
from tillroll.schemas import STAGING_COLUMNS
from tillroll.sources.scratch import materialize

# Descriptions within this edit distance of the most frequent one are classified as typos.
MAX_TYPO_EDIT_DISTANCE = 2


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null, distinct and space-padded counts, maximum length and mode in a single scan."""
    value, count = col("value"), col("count")
    exploded_values = posexplode(
        array(*(col(name).cast("string") for name in df.columns))
    )
    value_counts = (
        df.select(exploded_values.alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    # Add a placeholder row with a null count per column, so that an empty table still produces a profile.
    positions = df.sparkSession.range(0, len(df.columns), 1, 1).toDF("position")
    return (
        value_counts.unionByName(positions, allowMissingColumns=True)
        .groupBy(lit(df.columns)[col("position")].alias("column_name"))
        .agg(
            total(count, value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            total(count, value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.max(length(value)).alias("max_length"),
            most_frequent("value", "count", null_can_win=False).alias("top_value"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def discover_dependencies(staging: DataFrame) -> DataFrame:
    """Measure functional dependency strength for each ordered column pair over non-cancelled rows."""
    non_cancelled = ensure_parallelism(
        staging.filter(is_non_cancelled()), "invoice_no", "invoice_date"
    )
    return measure_dependency_strengths(non_cancelled, STAGING_COLUMNS)


def description_variants(staging: DataFrame) -> DataFrame:
    """Find and classify descriptions that differ from the most frequent one for their stock code."""
    description_counts = materialize(
        staging.filter(is_non_cancelled() & all_not_null("stock_code"))
        .groupBy("stock_code", "description")
        .agg(F.count("*").alias("row_count"))
    )
    main_descriptions = materialize(
        description_counts.filter(all_not_null("description"))
        .groupBy("stock_code")
        .agg(most_frequent("description", "row_count").alias("main_description"))
    )
    variant = col("description")
    main_description = col("main_description")
    edit_distance = col("edits")
    variant_kind = first_matching_label(
        {
            "missing": variant.isNull(),
            "case_or_space": edit_distance == 0,
            "typo": edit_distance > 0,
        },
        default="other",
    )
    return (
        lookup(description_counts, main_descriptions, ["stock_code"])
        .filter(~variant.eqNullSafe(main_description))
        # With a threshold, levenshtein runs in linear time and returns -1 if the distance exceeds it.
        .withColumn(
            "edits",
            levenshtein(fold(variant), fold(main_description), MAX_TYPO_EDIT_DISTANCE),
        )
        .select(
            "stock_code",
            variant,
            main_description,
            "row_count",
            variant_kind.alias("kind"),
        )
    )
