"""Publish the five data marts used by the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillroll.analysis import cohorts, products, revenue, rfm
from tillroll.analysis.sales import compute_invoice_totals
from tillroll.functions.money import round_money, total
from tillroll.operators.frames import union_all
from tillroll.schemas import Star
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Draft, Release, publishing
from tillroll.sources.tables import open_star, fingerprint_star

# Column summed for each mart's control total, which consumers use to check completeness.
CONTROL_COLUMNS = {
    "top_products_by_revenue": "total_revenue",
    "rfm_segmented": "amount_spent",
    "rfm_segment_summary": "total_revenue",
    "cohort_retention": "returning_customers",
    "revenue_trends": "monthly_revenue",
}

MART_KEYS = {
    "top_products_by_revenue": ["stock_code"],
    "rfm_segmented": ["customer_id"],
    "rfm_segment_summary": ["category"],
    "cohort_retention": ["cohort", "month_number"],
    "revenue_trends": ["month"],
}

MART_VIEWS = ("rfm_segmented", "cohort_retention")

# Release metadata entry that maps each mart to the `fingerprint_star` value of its source.
_SOURCE_STATE_KEY = "marts_made_from"


def write_marts(draft: Draft, star: Star) -> None:
    """Write the five marts concurrently, computing invoice totals once for RFM segments and revenue trends."""

    def write_segments(invoice_totals: DataFrame) -> None:
        segments = draft.replace(
            "rfm_segmented", rfm.segment_customers(star, totals=invoice_totals)
        )
        draft.replace("rfm_segment_summary", rfm.summarize_segments(segments))

    def write_from_totals() -> None:
        invoice_totals = materialize(
            compute_invoice_totals(star).select(
                "customer_id", "invoice_date", "revenue"
            )
        )
        run_concurrently(
            draft.spark,
            lambda: write_segments(invoice_totals),
            lambda: draft.replace(
                "revenue_trends", revenue.revenue_trends(star, invoice_totals)
            ),
        )

    run_concurrently(
        draft.spark,
        write_from_totals,
        lambda: draft.replace(
            "top_products_by_revenue", products.top_products_by_revenue(star)
        ),
        lambda: draft.replace(
            "cohort_retention", cohorts.cohort_retention(star.invoices)
        ),
    )


def record_source_state(draft: Draft, fingerprint: str) -> None:
    """Record the fingerprint of the star schema that the draft's marts were built from."""
    draft.notes[_SOURCE_STATE_KEY] = dict.fromkeys(CONTROL_COLUMNS, fingerprint)


def has_marts(release: Release) -> bool:
    return all(name in release for name in CONTROL_COLUMNS)


def find_stale_marts(star: Release, marts: Release) -> list[str]:
    """Return the marts that are missing or whose source fingerprint differs from the current star schema's."""
    fingerprint = fingerprint_star(star)
    source_fingerprints = marts.notes.get(_SOURCE_STATE_KEY, {})
    return [
        name
        for name in CONTROL_COLUMNS
        if name not in marts or source_fingerprints.get(name) != fingerprint
    ]


def compute_control_totals(marts: Release) -> DataFrame:
    """Return the row count and control total of each stored mart."""
    return union_all(
        marts.read(name).select(
            lit(name).alias("mart"),
            count("*").alias("row_count"),
            round_money(total(round_money(col(column)))).alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def publish_marts(
    spark: SparkSession, star_location: str, mart_location: str
) -> DataFrame:
    """Atomically overwrite the marts, register the customer marts as SQL views, and return control totals."""
    star_release = Release(spark, star_location)
    with publishing(spark, mart_location) as draft:
        run_concurrently(
            spark,
            lambda: write_marts(draft, open_star(spark, star_location)),
            lambda: record_source_state(draft, fingerprint_star(star_release)),
        )
    draft.create_views(*MART_VIEWS)
    return compute_control_totals(draft)


def register_marts(spark: SparkSession, mart_location: str, database: str) -> None:
    """Create persistent catalog views over the published marts for dashboards to query."""
    marts = Release(spark, mart_location)
    for name in CONTROL_COLUMNS:
        (folder,) = marts.folders(name)
        source = f"parquet.`{folder.replace('`', '``')}`"
        statement = (
            f"CREATE OR REPLACE VIEW IDENTIFIER(:view) AS SELECT * FROM {source}"
        )
        spark.sql(statement, {"view": f"{database}.{name}"})
