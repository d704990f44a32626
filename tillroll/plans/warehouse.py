"""A warehouse location whose staging table, star schema tables and views any session can query by name.

Names are stored in the location's release files, so no metastore is required. Loads and migrations
published to the location are visible to the next session that opens it.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analysis import cohorts, rfm
from tillroll.plans.marts import (
    MART_VIEWS,
    record_source_state,
    find_stale_marts,
    write_marts,
)
from tillroll.profiling.reports import LIVE_VIEW, register_live_view
from tillroll.schemas import STAGING, STAGING_TABLE, STAR_TABLES, Star, require_schema
from tillroll.sources.store import Release, publish_table, publishing
from tillroll.sources.tables import read_release_star, fingerprint_star

SQL_NAMES = (STAGING_TABLE, *STAR_TABLES, LIVE_VIEW, *MART_VIEWS)


def create_warehouse(
    spark: SparkSession, location: str, star: Star | None = None
) -> None:
    """Publish an empty staging table, a copy of `star` (an empty star schema by default), and its marts.

    Raises FileExistsError if the location already has a published release.
    """
    star = star or Star(
        lambda name: spark.createDataFrame([], STAR_TABLES[name].schema)
    )
    tables = {
        name: require_schema(name, star.table(name), spec.schema)
        for name, spec in STAR_TABLES.items()
    }
    with publishing(spark, location) as draft:
        if draft.number > 1:
            raise FileExistsError(f"tables are published at {draft.root} already")
        draft.replace_all({STAGING_TABLE: spark.createDataFrame([], STAGING), **tables})
        write_marts(draft, read_release_star(draft))
        record_source_state(draft, fingerprint_star(draft))


def replace_staging(df: DataFrame, location: str) -> None:
    """Overwrite the staging table from a DataFrame instead of a folder of exports."""
    publish_table(require_schema(STAGING_TABLE, df, STAGING), location, STAGING_TABLE)


def open_warehouse(spark: SparkSession, location: str) -> None:
    """Register a location's tables as SQL views in this session, along with the staging and star schema views.

    The customer views read the published marts and are recomputed only if the marts are stale.
    Nothing is written to the location.
    """
    release = Release(spark, location)
    release.create_views()
    if STAGING_TABLE in release:
        register_live_view(release.read(STAGING_TABLE))
    if all(name in release for name in STAR_TABLES) and find_stale_marts(
        release, release
    ):
        star = read_release_star(release)
        rfm.segment_customers(star).createOrReplaceTempView("rfm_segmented")
        cohorts.cohort_retention(star.invoices).createOrReplaceTempView(
            "cohort_retention"
        )
