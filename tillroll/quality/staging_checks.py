"""Check staging for star schema constraint violations and extract completeness."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, regexp_extract, struct

from tillroll.functions.rules import (
    domain_problems,
    all_not_null,
    has_domain_violation,
    is_cancelled,
    is_non_cancelled,
)
from tillroll.operators.constraints import (
    FunctionalDependency,
    find_dependency_violations,
    count_nulls,
)
from tillroll.operators.ranking import POSITION, SLICE, range_partition
from tillroll.operators.sliced_window import over_slices, lag
from tillroll.schemas import STAGING_COLUMNS

REQUIRED_COLUMNS = tuple(name for name in STAGING_COLUMNS if name != "description")

# Functional dependencies assumed when normalising staging into four tables.
DEPENDENCIES = {
    "product": FunctionalDependency(["stock_code"], ["description"]),
    "customer": FunctionalDependency(["customer_id"], ["country"]),
    "invoice": FunctionalDependency(["invoice_no"], ["invoice_date", "customer_id"]),
    "line": FunctionalDependency(
        ["invoice_no", "stock_code"], ["quantity", "unit_price"]
    ),
    "customer_product": FunctionalDependency(
        ["stock_code", "customer_id"], ["quantity", "unit_price"]
    ),
}

# Sales, cancellations and adjustments share one number sequence, so the letter prefix is ignored.
_SEQUENCE_NUMBER = r"\A *[A-Za-z]?([0-9]{1,18}) *\z"


def not_null_violations(staging: DataFrame) -> DataFrame:
    """Count nulls in required columns, by column and invoice. Cancellations are not checked."""
    rows_to_check = staging.filter(~all_not_null("invoice_no") | ~is_cancelled())
    return count_nulls(rows_to_check, REQUIRED_COLUMNS, by=["invoice_no"])


def domain_violations(staging: DataFrame) -> DataFrame:
    """Find distinct values that violate their column's length or type constraint."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("bad_value"),
            reason.alias("problem"),
        )
        for name, reason in domain_problems().items()
    ]
    return (
        staging.filter(has_domain_violation())
        .select(inline(array(*checks)))
        .filter(all_not_null("problem"))
        .groupBy("column_name", "bad_value", "problem")
        .agg(count("*").alias("row_count"))
    )


def dependency_violations(staging: DataFrame) -> DataFrame:
    """Find keys in non-cancelled rows that violate any of the DEPENDENCIES."""
    return find_dependency_violations(staging.filter(is_non_cancelled()), DEPENDENCIES)


def invoice_number_gaps(staging: DataFrame) -> DataFrame:
    """Find ranges of missing numbers between the minimum and maximum invoice number."""
    number = col("number")
    previous_number = col("before")
    parsed_number = regexp_extract("invoice_no", _SEQUENCE_NUMBER, 1).try_cast("long")
    invoice_numbers = (
        staging.select("invoice_no").distinct().withColumn("number", parsed_number)
    )
    partitioned = range_partition(invoice_numbers, ["number", "invoice_no"]).filter(
        all_not_null("number")
    )
    with_previous = over_slices(
        partitioned, [], col(SLICE), [POSITION], before=lag(number)
    )
    return with_previous.filter(number - previous_number > 1).select(
        (previous_number + 1).alias("gap_start"),
        (number - 1).alias("gap_end"),
        (number - previous_number - 1).alias("missing_count"),
    )
