"""Extracts that supplement the star schema and marts. Each job overwrites its tables at the given location."""

from pyspark.sql import DataFrame

from tillroll.analysis import returns, rfm
from tillroll.schemas import Star
from tillroll.sketches import distinct
from tillroll.sources.store import publish_table, publishing
from tillroll.star.history import build_country_history

HISTORY_TABLE = "customer_country_history"
CANCELLATIONS_TABLE = "cancellations"
MATCHES_TABLE = "matched_cancellations"
SNAPSHOTS_TABLE = "rfm_monthly_segments"
SKETCHES_TABLE = "month_country_sketches"


def publish_country_history(staging: DataFrame, location: str) -> DataFrame:
    """Publish and return each customer's country history (SCD Type 2)."""
    return publish_table(build_country_history(staging), location, HISTORY_TABLE)


def publish_cancellations(staging: DataFrame, location: str) -> DataFrame:
    """Publish the cancellations excluded from the star schema and their matching sales, and return the matches."""
    with publishing(staging.sparkSession, location) as draft:
        cancellations = draft.replace(
            CANCELLATIONS_TABLE, returns.get_cancellations(staging)
        )
        return draft.replace(
            MATCHES_TABLE, returns.match_cancellations(cancellations, staging)
        )


def publish_monthly_segments(star: Star, location: str) -> DataFrame:
    """Publish month-end snapshots of each customer's RFM segment and return the segment sizes."""
    segments = publish_table(
        rfm.compute_monthly_segments(star), location, SNAPSHOTS_TABLE
    )
    return rfm.compute_segment_sizes(segments, "month")


def publish_sketches(staging: DataFrame, location: str) -> DataFrame:
    """Publish mergeable sketches per month and country, and return their estimates."""
    sketches = publish_table(
        distinct.build_month_country_sketches(staging), location, SKETCHES_TABLE
    )
    return distinct.estimate_subtotals(sketches)
