"""Constraint checks over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.quality import (
    export_checks,
    identities,
    reconciliation,
    staging_checks,
    star_checks,
)
from tillroll.sources.scratch import scratch_location
from tillroll.sources.tables import (
    read_export_archive,
    read_feed,
    read_staging,
    read_star_schema,
)
from tillroll.star.writers import rebuild_facts


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows with nulls in columns that the star schema requires, by invoice.

    Only the description is nullable. Cancellations are skipped because they are never migrated.
    """
    return staging_checks.not_null_violations(read_staging(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging values that violate the star schema's type and length constraints.

    Each distinct raw value is reported with its row count, so that it can be fixed at the
    source. Nulls are not violations.
    """
    return staging_checks.domain_violations(read_staging(spark, data_dir))


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that violate the functional dependencies the star schema relies on.

    Examples are a stock code with multiple descriptions and an invoice with multiple customers. The
    migration has to choose one value for each such key.
    """
    return staging_checks.dependency_violations(read_staging(spark, data_dir))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the invoice number sequence, which suggest an incomplete extract.

    Sales, cancellations and adjustments share the sequence, so a leading letter is ignored.
    """
    return staging_checks.invoice_number_gaps(read_staging(spark, data_dir))


def star_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored star schema for primary key, foreign key and not-null violations.

    Parquet does not enforce constraints, so this check stands in for database enforcement.
    """
    return star_checks.audit(read_star_schema(spark, data_dir))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be null or duplicated if the feed were appended as is.

    This shows why deliveries must be merged. Each key is reported with its existing rows and its
    distinct incoming rows.
    """
    return star_checks.unique_violations(
        read_star_schema(spark, data_dir), read_feed(spark, data_dir)
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned customer, invoice and product references in the star schema or the feed.

    Keys must match exactly, so a code that differs only in case is reported as missing. A redelivered
    record is counted once.
    """
    return star_checks.foreign_key_violations(
        read_star_schema(spark, data_dir), read_feed(spark, data_dir)
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customer accounts linked by shared invoices.

    Links are transitive. Each group is identified by its minimum customer ID, and an unlinked
    account forms its own group.
    """
    return identities.linked_customer_accounts(read_staging(spark, data_dir))


def stock_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that were sold under the same descriptions.

    Matching ignores case and whitespace, and links are transitive across product renames. Each family
    likely represents one product and is identified by its minimum stock code.
    """
    return identities.stock_code_families(read_staging(spark, data_dir))


def key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes and customer IDs that differ from a more frequent value only in formatting.

    Matching ignores case, whitespace and a trailing ".0". Each variant splits a product's or customer's
    metrics across multiple keys in the star schema.
    """
    return identities.key_variants(read_staging(spark, data_dir))


def repeated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files that were redelivered under a different name.

    The loader does not deduplicate files, so each of these produces duplicate records unless it is removed
    from the folder before loading.
    """
    return export_checks.repeated_exports(read_export_archive(spark, data_dir))


def reconcile_migrated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and reconcile its monthly revenue with staging.

    The adjustments cover excluded rows, prices rounded to cents, and lines reassigned to their invoice's
    date. The unexplained difference should be 0.
    """
    staging = read_staging(spark, data_dir)
    star = rebuild_facts(staging, scratch_location(spark, "star"))
    return reconciliation.revenue_reconciliation(staging, star)
