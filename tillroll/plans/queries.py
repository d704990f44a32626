"""Batch jobs that run on the tables in a data directory and write their output to a scratch location."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.frames import row_counts
from tillroll.plans.load import load
from tillroll.plans.marts import publish_marts
from tillroll.plans.migrate import MigrationStopped, migrate
from tillroll.plans.profile import profile
from tillroll.plans.refresh import refresh
from tillroll.plans.update import update
from tillroll.plans.warehouse import (
    SQL_NAMES,
    create_warehouse,
    open_warehouse,
    replace_staging,
)
from tillroll.schemas import STAR_TABLES
from tillroll.sources.exports import unpack_archive
from tillroll.sources.scratch import materialize, scratch_location
from tillroll.sources.tables import (
    open_star,
    publish_scratch_copy,
    read_export_archive,
    read_feed,
    read_staging,
    read_star_schema,
    staging_path,
)


def _unpack_exports(spark: SparkSession, data_dir: str) -> str:
    export_folder = scratch_location(spark, "exports")
    unpack_archive(read_export_archive(spark, data_dir), export_folder)
    return export_folder


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into staging, rejecting malformed files and records.

    Fields are mapped by position and kept as strings; only missing-value tokens such as NA become null. A file
    is rejected entirely unless its header has eight fields. Returns the staged rows, including duplicates.
    """
    return load(
        spark, _unpack_exports(spark, data_dir), scratch_location(spark, "staging")
    )


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging data quality report and return its summary metrics.

    The single result row has price statistics and counts of cancellations, missing customers, negative
    quantities and unpaid rows. It previews what the migration will exclude before any data is changed.
    """
    return profile(
        spark, staging_path(spark, data_dir), scratch_location(spark, "report")
    )


def migrate_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise staging into a validated star schema and return its row counts.

    All four tables are replaced atomically, and only if their key constraints hold. Rows with overlong
    keys or unparseable values are written to a quarantine table with the rejection reason.
    """
    return migrate(
        spark, staging_path(spark, data_dir), scratch_location(spark, "star")
    )


def publish_analysis_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five dashboard marts from the stored star schema and return their control totals.

    Each row gives a mart's row count and the sum of one column, both read back from the written table,
    so that the dashboard can verify completeness.
    """
    return publish_marts(spark, data_dir, scratch_location(spark, "marts"))


def refresh_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from export files to marts and return the segment summary.

    Staging, the profile, the star schema and the marts are published atomically. If a stage fails,
    downstream stages are skipped and the previously published tables stay in place.
    """
    return refresh(
        spark, _unpack_exports(spark, data_dir), scratch_location(spark, "warehouse")
    )


def resume_stopped_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart by interrupting and resuming a migration on a copy of the stored star schema.

    Returns the published row counts after the interruption and after completion.
    """
    staging_location = staging_path(spark, data_dir)
    star_location = publish_scratch_copy(spark, data_dir, *STAR_TABLES)

    def count_published_rows(phase: str) -> DataFrame:
        counts = row_counts(open_star(spark, star_location).tables())
        return counts.select(lit(phase).alias("moment"), "*")

    with suppress(MigrationStopped):
        migrate(
            spark,
            staging_location,
            star_location,
            stop_before=lambda table: table == "invoices",
        )
    stopped_counts = materialize(count_published_rows("stopped"))
    migrate(spark, staging_location, star_location)
    return stopped_counts.unionByName(count_published_rows("finished"))


def refresh_marts_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish marts from a copy of the stored star schema, merge the feed, and report the changes per mart.

    Rows are matched on the mart's key. Closed months, historical cohorts and the segments of customers
    with no new purchases can all change.
    """
    star_path = publish_scratch_copy(spark, data_dir, *STAR_TABLES)
    mart_path = scratch_location(spark, "marts")
    publish_marts(spark, star_path, mart_path)
    return update(read_feed(spark, data_dir), star_path, mart_path)


def publish_sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load and migrate a warehouse, returning the row count of every table and view after each step.

    The warehouse starts with the stored star schema and an empty staging table. Each set of counts
    comes from a new session that is given only the warehouse location.
    """
    location = scratch_location(spark, "warehouse")

    def collect_row_counts(phase: str) -> list[tuple]:
        session = spark.newSession()
        open_warehouse(session, location)
        return [
            (phase, *row)
            for row in row_counts(
                {name: session.table(name) for name in SQL_NAMES}
            ).collect()
        ]

    create_warehouse(spark, location, read_star_schema(spark, data_dir))
    counts = collect_row_counts("created")
    replace_staging(read_staging(spark, data_dir), location)
    counts += collect_row_counts("loaded")
    migrate(spark, location, location)
    return spark.createDataFrame(
        counts + collect_row_counts("migrated"),
        "moment string, relation_name string, row_count long",
    )
