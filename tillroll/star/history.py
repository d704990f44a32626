"""Customer country history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.functions.parsing import parse_columns
from tillroll.functions.periods import month_index
from tillroll.functions.rules import all_not_null, is_non_cancelled
from tillroll.operators.sliced_window import (
    SlicedFunction,
    lead,
    over_slices,
    lag,
    running_sum,
)
from tillroll.sources.scratch import materialize


def _apply_customer_windows(df: DataFrame, **functions: SlicedFunction) -> DataFrame:
    """Apply window functions per customer, sliced by month to avoid skew from high-volume customers."""
    return over_slices(
        materialize(df),
        ["customer_id"],
        month_index("valid_from"),
        ["valid_from"],
        **functions
    )


def build_country_history(staging: DataFrame) -> DataFrame:
    """Build one version per consecutive run of a customer's country. valid_to is null if current."""
    columns = ("customer_id", "invoice_date", "country")
    # An invoice's rows mostly share these values, so deduplicating first leaves few dates to parse.
    distinct_df = (
        staging.filter(is_non_cancelled() & all_not_null(*columns))
        .select(*columns)
        .distinct()
    )
    observations_df = (
        parse_columns(distinct_df, "invoice_date")
        .filter(all_not_null("invoice_date"))
        .groupBy("customer_id", col("invoice_date").alias("valid_from"))
        .agg(F.min("country").alias("country"))
    )
    lagged_df = _apply_customer_windows(observations_df, earlier=lag(col("country")))
    changes_df = lagged_df.filter(~col("country").eqNullSafe(col("earlier"))).drop(
        "earlier"
    )
    versions_df = _apply_customer_windows(
        changes_df, version=running_sum(lit(1)), valid_to=lead(col("valid_from"))
    )
    return versions_df.select(
        "customer_id", col("version").cast("int"), "country", "valid_from", "valid_to"
    )
