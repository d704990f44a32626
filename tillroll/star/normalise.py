"""Transformations from staging to the four star tables and the quarantine table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, concat_ws, lit, when

from tillroll.functions.parsing import as_stored_price, as_timestamp, parse_columns
from tillroll.functions.rules import (
    domain_problems,
    all_not_null,
    has_domain_violation,
    is_fact_line,
    is_non_cancelled,
    is_loadable,
)
from tillroll.operators.mode import mode_per_key
from tillroll.operators.ranking import with_row_number
from tillroll.schemas import STAR_TABLES

# A valid invoice number has at most 20 characters, so this caps the broadcast at 40 MB.
MAX_BROADCAST_INVOICES = 500_000


def products(staging: DataFrame) -> DataFrame:
    """Return each stock code with its most frequent description, which may be null."""
    return mode_per_key(staging.filter(is_loadable()), "stock_code", "description")


def customers(staging: DataFrame) -> DataFrame:
    """Return each customer with their most frequent country, which may be null."""
    return mode_per_key(staging.filter(is_loadable()), "customer_id", "country")


def invoice_header_aggregates() -> list[Column]:
    """Return aggregates that resolve conflicting header values across an invoice's parsed rows.

    They select the earliest date and the lexicographically greatest customer ID. Both are
    associative and commutative, so partial headers can be merged in any order.
    """
    return [
        F.min("invoice_date").alias("invoice_date"),
        F.max("customer_id").alias("customer_id"),
    ]


def invoice_headers(staging: DataFrame) -> DataFrame:
    """Return one header per invoice with a known customer. Dated headers form the invoices table."""
    # An invoice's rows mostly share these values, so deduplicating first leaves few dates to parse.
    raw_df = staging.filter(is_loadable() & all_not_null("customer_id")).select(
        *STAR_TABLES["invoices"].schema.names
    )
    return (
        parse_columns(raw_df.distinct(), "invoice_date")
        .groupBy("invoice_no")
        .agg(*invoice_header_aggregates())
    )


def invoice_line_columns() -> list[Column]:
    """Return the columns to select from parsed rows for the fact table."""
    price = as_stored_price(col("unit_price")).alias("unit_price")
    return [col("invoice_no"), col("stock_code"), col("quantity"), price]


def fact_amount() -> Column:
    """Return a parsed row's revenue, or null if the row doesn't qualify for the fact table."""
    return when(is_fact_line(), col("quantity") * as_stored_price(col("unit_price")))


def invoice_lines(staging: DataFrame, undated_df: DataFrame) -> DataFrame:
    """Build the fact table with a gapless line_id. Duplicate rows are kept as separate lines.

    Products and invoice headers are derived from the same staging rows as the lines. Excluding
    the few invoices in `undated_df` therefore satisfies both foreign keys, and avoids joining
    the largest table to two other large tables.
    """
    dated_df = _exclude_undated_invoices(
        staging.filter(is_loadable() & all_not_null("customer_id")), undated_df
    )
    lines_df = (
        parse_columns(dated_df, "quantity", "unit_price")
        .filter(is_fact_line())
        .select(*invoice_line_columns())
    )
    return with_row_number(lines_df, "line_id").select(
        *STAR_TABLES["invoice_lines"].schema.names
    )


def _exclude_undated_invoices(rows: DataFrame, undated_df: DataFrame) -> DataFrame:
    """Drop undated invoices from known customers' loadable rows, without shuffling the bulk of them."""
    keys_df = undated_df.select("invoice_no")
    if keys_df.count() <= MAX_BROADCAST_INVOICES:
        return rows.join(broadcast(keys_df), "invoice_no", "left_anti")
    # A row with a parseable date implies a dated invoice, so only the other rows need the anti join.
    has_date = as_timestamp(col("invoice_date")).isNotNull()
    return rows.filter(has_date).unionByName(
        rows.filter(~has_date).join(keys_df, "invoice_no", "left_anti")
    )


def get_quarantined_rows(staging: DataFrame) -> DataFrame:
    """Return non-cancelled rows with an overlong key or a value that doesn't fit its type.

    The original values are preserved, and a reason column lists the violations.
    """
    reasons = [
        concat(lit(f"{name}: "), violation)
        for name, violation in domain_problems().items()
    ]
    return staging.filter(is_non_cancelled() & has_domain_violation()).withColumn(
        "reason", concat_ws(", ", *reasons)
    )
