"""Entry points that build individual star tables from a data directory's staging table."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import row_counts
from tillroll.plans.extracts import publish_country_history
from tillroll.sources.scratch import scratch_location
from tillroll.sources.tables import read_staging, read_star_schema
from tillroll.star.writers import rebuild_facts, rebuild_table


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension: each stock code with its most frequent description.

    Anonymous and unpaid rows are included. Ties resolve to the lexicographically smallest
    description, and null counts as a candidate value.
    """
    return rebuild_table(
        read_staging(spark, data_dir), scratch_location(spark, "star"), "products"
    )


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension: each customer with their most frequent country.

    Customers with only cancellations are excluded. Those whose most frequent country is null are
    kept, and also reported in a separate table.
    """
    return rebuild_table(
        read_staging(spark, data_dir), scratch_location(spark, "star"), "customers"
    )


def build_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed header per invoice that has a known customer and a date.

    Conflicting values resolve to the earliest date and the lexicographically greatest customer ID.
    Invoices without a parseable date are reported in a separate table.
    """
    return rebuild_table(
        read_staging(spark, data_dir), scratch_location(spark, "star"), "invoices"
    )


def build_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed fact table with a gapless surrogate key, plus the referenced invoices and products.

    A line is a known customer's purchase with a positive quantity and price. The price is rounded
    to cents after filtering. Duplicate rows are kept as separate lines.
    """
    return rebuild_facts(
        read_staging(spark, data_dir), scratch_location(spark, "star")
    ).invoice_lines


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's country history as a type 2 slowly changing dimension.

    A customer's versions never overlap, and the current one has a null valid_to. Returning to a
    previous country starts a new version.
    """
    return publish_country_history(
        read_staging(spark, data_dir), scratch_location(spark, "history")
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored star table."""
    return row_counts(read_star_schema(spark, data_dir).tables())
