"""Profile the staging table and write the data quality report."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.profiling import reports
from tillroll.profiling.headline import headline_figures
from tillroll.sources.store import Draft, publishing
from tillroll.sources.tables import open_staging

HEADLINE_TABLE = "headline_figures"


def write_profile(draft: Draft, staging: DataFrame) -> None:
    """Write the summary metrics and the four report tables concurrently."""
    draft.replace_all(
        {
            HEADLINE_TABLE: headline_figures(staging),
            "top_stock_codes_by_sales": reports.top_stock_codes(staging),
            "country_breakdown": reports.country_breakdown(staging),
            "monthly_profile": reports.monthly_profile(staging),
            "duplicate_line_keys": reports.duplicate_line_keys(staging),
        }
    )


def profile(
    spark: SparkSession, staging_location: str, report_location: str
) -> DataFrame:
    """Overwrite the report tables and return the summary metrics. Staging is not modified."""
    staging = open_staging(spark, staging_location)
    reports.register_live_view(staging)
    with publishing(spark, report_location) as draft:
        write_profile(draft, staging)
    return draft.read(HEADLINE_TABLE)
