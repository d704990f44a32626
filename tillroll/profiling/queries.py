"""Profiling queries over the staging table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.profiling import columns, headline, reports
from tillroll.sources.tables import read_staging


def non_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-cancelled staging rows that have an invoice number, and register them as a SQL view.

    Most reports are based on these rows. Only an upper-case C as the first character of the invoice
    number marks a cancellation. Values are not trimmed or cast.
    """
    return reports.register_live_view(read_staging(spark, data_dir))


def cancelled_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellation rows."""
    return headline.cancelled_count(read_staging(spark, data_dir))


def negative_quantity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-cancelled rows with a negative quantity.

    These are write-offs of lost or damaged stock, which are excluded from the fact table.
    """
    return headline.negative_quantity_count(read_staging(spark, data_dir))


def non_positive_price_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-cancelled rows with a zero or negative unit price.

    These are gifts and bookkeeping adjustments, which are excluded from the fact table.
    """
    return headline.non_positive_price_count(read_staging(spark, data_dir))


def row_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with and without a customer ID, distinct customers, and customers with a purchase."""
    return headline.row_count_summary(read_staging(spark, data_dir))


def unit_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and minimum unit price paid by known customers in known countries."""
    return headline.unit_price_stats(read_staging(spark, data_dir))


def unspecified_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers on sales with no known country."""
    return headline.unspecified_country_customers(read_staging(spark, data_dir))


def top_stock_codes_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stock codes with the most non-cancelled rows.

    Rows are counted regardless of quantity or price. Ties are broken by ascending stock code, and null
    codes form their own group.
    """
    return reports.top_stock_codes(read_staging(spark, data_dir))


def customers_without_successful_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who appear only on cancellations or on rows without an invoice number.

    They are never loaded into the star schema, which explains why it has fewer customers than staging.
    """
    return reports.customers_without_sale(read_staging(spark, data_dir))


def country_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the volume, revenue and prices of staged sales by country.

    A sale is a non-cancelled row with a customer ID and a positive quantity and price. "Unspecified" and
    null countries each form their own group. Amounts are rounded only after aggregation.
    """
    return reports.country_breakdown(read_staging(spark, data_dir))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the revenue, mean price and volume of staged sales by month.

    Sales without a known country are excluded, and each row uses its own date and unrounded price.
    Month names are padded to nine characters.
    """
    return reports.monthly_profile(read_staging(spark, data_dir))


def duplicate_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (invoice_no, stock_code) pairs.

    Any duplicate rules out the pair as the fact table's primary key, which is why the table has a line_id.
    """
    return reports.duplicate_line_keys(read_staging(spark, data_dir))


def exclusion_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts and amounts by the first cleaning rule that excludes each row.

    Every staging row is assigned exactly one reason, defaulting to "kept", so the counts sum to
    the table's row count.
    """
    return reports.exclusion_waterfall(read_staging(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null, distinct and space-padded counts, maximum length and mode.

    Values are compared as raw strings, and an empty string is not treated as null. Distinct counts are exact.
    """
    return columns.column_profile(read_staging(spark, data_dir))


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate functional dependencies between columns to support the star schema design.

    For each ordered column pair, counts the distinct determinant values, those with multiple dependent
    values, and the minimum number of non-cancelled rows to remove for the dependency to hold.
    """
    return columns.discover_dependencies(read_staging(spark, data_dir))


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that are missing, differ in case or whitespace, contain typos or are reworded.

    Each is compared with the most frequent description for its stock code. An edit distance of up to two
    is classified as a typo.
    """
    return columns.description_variants(read_staging(spark, data_dir))
