"""CLI command handlers. A returned DataFrame is shown to the user.

The first line of each handler's docstring is the command's help text.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalogue import get_named_queries
from tillroll.incremental import merges, restatement
from tillroll.plans import extracts
from tillroll.plans.load import LOG_TABLE, load
from tillroll.plans.marts import (
    CONTROL_COLUMNS,
    has_marts,
    publish_marts,
    register_marts,
    find_stale_marts,
)
from tillroll.plans.migrate import migrate
from tillroll.plans.predictions import publish_predictions
from tillroll.plans.profile import profile
from tillroll.plans.refresh import refresh
from tillroll.plans.update import update
from tillroll.plans.warehouse import create_warehouse, open_warehouse
from tillroll.quality.reconciliation import revenue_reconciliation
from tillroll.quality.star_checks import audit, require_valid_keys
from tillroll.schemas import FEED, STAR_TABLES
from tillroll.sources.store import Release, publishing
from tillroll.sources.tables import open_feed, open_staging, open_star
from tillroll.streaming import customers, entities, ingest, monitors, sessions
from tillroll.streaming.sources import read_deliveries

# Extract name -> (publish function, source reader).
EXTRACTS = {
    "country-history": (extracts.publish_country_history, open_staging),
    "cancellations": (extracts.publish_cancellations, open_staging),
    "sketches": (extracts.publish_sketches, open_staging),
    "monthly-segments": (extracts.publish_monthly_segments, open_star),
}

# Streaming jobs over Parquet deliveries: name -> (job function, input schema).
STREAMS = {
    "feed": (ingest.stage_feed, FEED),
    "quality": (monitors.monitor_quality, FEED),
    "revenue": (monitors.track_hourly_revenue, FEED),
    "cancellations": (monitors.flag_quick_cancellations, FEED),
    "invoices": (entities.track_invoices, FEED),
    "descriptions": (entities.track_descriptions, FEED),
    "sessions": (sessions.track_sessions, FEED),
    "measures": (customers.track_measures, FEED),
    "retention": (customers.track_retention, STAR_TABLES["invoices"].schema),
}


def run_create(spark: SparkSession, output: str, history: str | None) -> None:
    """Create a warehouse: one location for staging, the star schema and its downstream marts."""
    create_warehouse(spark, output, open_star(spark, history) if history else None)


def run_load(spark: SparkSession, exports: str, staging: str) -> DataFrame:
    """Overwrite staging with the CSV and .xlsx files in a folder.

    Shows the load log, sorted by status and rejected record count so problem files come first.
    """
    load(spark, exports, staging)
    return (
        Release(spark, staging)
        .read(LOG_TABLE)
        .orderBy("status", "rejected_records", ascending=False)
    )


def run_profile(spark: SparkSession, staging: str, output: str) -> DataFrame:
    """Write the data-quality report on staging."""
    return profile(spark, staging, output)


def run_migrate(spark: SparkSession, staging: str, star: str) -> DataFrame:
    """Rebuild the star schema from staging, or resume an interrupted rebuild."""
    return migrate(spark, staging, star)


def run_marts(
    spark: SparkSession, star: str, output: str, database: str | None
) -> DataFrame:
    """Publish the dashboard's marts from the star schema."""
    totals = publish_marts(spark, star, output)
    if database:
        register_marts(spark, output, database)
    return totals


def run_refresh(
    spark: SparkSession, exports: str, output: str, database: str | None
) -> DataFrame:
    """Run the full pipeline: load, profile, migrate and marts."""
    summary = refresh(spark, exports, output)
    if database:
        register_marts(spark, output, database)
    return summary


def run_audit(spark: SparkSession, star: str) -> None:
    """Check the star schema's constraints, and fail on a key violation."""
    require_valid_keys(audit(open_star(spark, star)))


def run_reconcile(spark: SparkSession, staging: str, star: str) -> DataFrame:
    """Reconcile monthly revenue between staging and the star schema."""
    return revenue_reconciliation(
        open_staging(spark, staging), open_star(spark, star)
    ).orderBy("month")


def run_extract(spark: SparkSession, name: str, source: str, output: str) -> DataFrame:
    """Publish an extract, a supplementary table outside the star schema and marts."""
    publish, open_source = EXTRACTS[name]
    return publish(open_source(spark, source), output)


def run_predict(spark: SparkSession, star: str, output: str) -> DataFrame:
    """Fit the models on the whole star schema and publish their predictions."""
    return publish_predictions(spark, star, output)


def run_merge(
    spark: SparkSession, feed: str, star: str, marts: str | None
) -> DataFrame:
    """Merge deliveries into a published star schema. The merge is idempotent.

    Also updates the marts at the given location, or else any stored with the star schema, and
    shows their changes.
    """
    marts = marts or (star if has_marts(Release(spark, star)) else None)
    records = open_feed(spark, feed)
    return (
        update(records, star, marts)
        if marts
        else merges.merge_deliveries(records, star)
    )


def run_status(spark: SparkSession, star: str, marts: str) -> DataFrame:
    """Show which marts are stale because the star schema has changed since they were built."""
    stale_marts = find_stale_marts(Release(spark, star), Release(spark, marts))
    return spark.createDataFrame(
        [(name, name in stale_marts) for name in CONTROL_COLUMNS],
        "mart string, stale boolean",
    )


def run_restate(spark: SparkSession, feed: str, star: str, output: str) -> DataFrame:
    """Restate monthly revenue for deliveries not yet merged into the star schema.

    The first run at an output location publishes a monthly baseline from the current star schema.
    """
    current_star = open_star(spark, star)
    if restatement.MONTHLY_TABLE not in Release(spark, output):
        restatement.publish_monthly_baseline(current_star, output)
    return restatement.restate(current_star, open_feed(spark, feed), output).orderBy(
        "month"
    )


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    output: str,
    every: str | None,
    history: str | None,
) -> None:
    """Run a streaming job that updates a table from new files in a landing folder."""
    if name == "exports":
        ingest.load_exports(spark, inbox, output, every).awaitTermination()
        return
    if name == "measures" and history:
        customers.seed_measures(open_star(spark, history), output)
    job, schema = STREAMS[name]
    job(read_deliveries(spark, inbox, schema), output, every).awaitTermination()


def run_query(spark: SparkSession, name: str, data: str, save: str | None) -> DataFrame:
    """Run a named query on a data folder, or on the output of refresh."""
    result = get_named_queries()[name](spark, data)
    if save is None:
        return result
    result.write.parquet(save)
    return spark.read.parquet(save)


def run_sql(spark: SparkSession, location: str, statement: str) -> DataFrame:
    """Run Spark SQL on the tables published at a location.

    Staging also provides the non_cancelled_orders view, and the star schema provides the
    rfm_segmented and cohort_retention views.
    """
    open_warehouse(spark, location)
    return spark.sql(statement)


def run_tables(spark: SparkSession, location: str) -> None:
    """List the tables published at a location and their active data folders."""
    release = Release(spark, location)
    for name in release:
        print(name, *release.folders(name), sep="\n    ")


def run_compact(spark: SparkSession, location: str) -> None:
    """Compact tables that merges or micro-batches have fragmented across multiple folders."""
    with publishing(spark, location) as draft:
        for name in draft:
            if len(draft.folders(name)) > 1:
                draft.compact(name)
