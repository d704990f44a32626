"""Data skew tests: no single task should receive all rows for a hot invoice, product or customer.

Broadcast joins are disabled to simulate tables too large for one machine. AQE skew join handling
is also disabled, because it is a fallback and queries must not rely on it alone.
"""

from datetime import datetime

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count

from tests.awkward import write_tables
from tests.event_log import get_shuffle_read_counts
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, make_staging_row
from tillroll.catalogue import get_named_queries
from tillroll.session import configured
from tillroll.sources.tables import read_staging
from tillroll.streaming import replay

LARGE_DATA_CONFIG = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.maxPartitionBytes": "40k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}

ROW_COUNT = 30_000
# Maximum fraction of a table or shuffle that one task may read. A hot key holds a third of the rows.
MAX_TASK_SHARE = 0.2


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Write skewed tables where one invoice, one product and one customer each hold a third of the rows."""
    data_dir = write_tables(tmp_path_factory.mktemp("hot"), {})
    transactions_sql = f"""
        SELECT n,
            if(hash(n, 1) % 3 = 0, 0, n // 3)::TEXT AS invoice_no,
            if(hash(n, 2) % 3 = 0, 0, hash(n, 3) % 2000)::TEXT AS stock_code,
            'MUG ' || stock_code AS description,
            (hash(n, 4) % 20 + 1)::INTEGER AS quantity,
            TIMESTAMP '2023-01-01' + to_minutes(20 * n) AS invoice_date,
            (hash(n, 5) % 900 / 100)::DECIMAL(10, 2) AS unit_price,
            if(hash(n, 6) % 3 = 0, 0, hash(n, 7) % 3000)::TEXT AS customer_id,
            'Land ' || if(hash(n, 8) % 3 = 0, hash(n, 9) % 30, 0) AS country
        FROM range({ROW_COUNT}) AS numbers (n)"""
    invoice_no_expr = "if(n % 50 = 0, 'C', '') || invoice_no"
    projections = {
        "raw_transactions": f"{invoice_no_expr} AS invoice_no, COLUMNS(* EXCLUDE (n, invoice_no))::TEXT",
        "transaction_feed": "n AS record_id, invoice_date AS sent_at, COLUMNS(* EXCLUDE n)::TEXT",
        "stored_products": "DISTINCT stock_code, description",
        "stored_customers": "DISTINCT ON (customer_id) customer_id, country",
        "stored_invoices": "n::TEXT AS invoice_no, invoice_date, customer_id",
        "stored_invoice_lines": "n AS line_id, invoice_no, stock_code, quantity, unit_price",
    }
    for name, columns in projections.items():
        table = duckdb.sql(f"SELECT {columns} FROM ({transactions_sql})")
        table.write_parquet(f"{data_dir}/{name}.parquet", row_group_size=2048)
    return data_dir


@pytest.fixture
def lopsided_stages(spark, event_folder, hot_dir):
    """Return a function that runs a query on the hot-key tables and returns its skewed stages.

    Hot keys use a separate join path, so the result is also checked against reference SQL if available.
    """

    def find_skewed_stages(query, data_dir: str = hot_dir) -> list[list[int]]:
        def run_query() -> None:
            result_df = query(spark, data_dir)
            if query in STATEMENTS:
                assert_matches_sql(result_df, data_dir, STATEMENTS[query])
            else:
                assert result_df.collect()

        with configured(spark, LARGE_DATA_CONFIG):
            stages = get_shuffle_read_counts(spark, event_folder, run_query)
        return [read_counts for read_counts in stages if _is_skewed(read_counts)]

    return find_skewed_stages


def _is_skewed(read_counts: list[int]) -> bool:
    """Check for skew, allowing for small streams with so few tasks that even equal shares are large."""
    even_share = sum(read_counts) / max(len(read_counts), 2)
    return (
        max(read_counts) > MAX_TASK_SHARE * max(ROW_COUNT, sum(read_counts))
        and max(read_counts) > 1.2 * even_share
    )


def test_detects_skew_in_naive_window_over_hot_key(lopsided_stages):
    def count_by_customer(spark, data_dir):
        return read_staging(spark, data_dir).select(
            count("*").over(Window.partitionBy("customer_id"))
        )

    assert lopsided_stages(count_by_customer)


@pytest.mark.parametrize(
    "name",
    [
        "profile_staging",
        "migrate_star_schema",
        "publish_analysis_marts",
        "dependency_violations",
        "description_variants",
        "customer_country_history",
        "product_performance",
        "top_products_per_country",
        "revenue_overview",
        "revenue_growth_bridge",
        "rolling_daily_activity",
        "price_outliers",
        "basket_pair_rules",
        "frequent_itemsets",
        "match_cancellations",
        "merge_deliveries",
        "restate_monthly_revenue",
        "stream_cohort_retention",
        "stream_invoice_totals",
        "stream_order_sessions",
        "product_recommendations",
        "product_demand_forecast",
        "daily_revenue_forecast",
        "unusual_invoices",
    ],
)
def test_query_has_no_skewed_stages(lopsided_stages, name):
    assert lopsided_stages(get_named_queries()[name]) == []


def test_quick_cancellations_avoid_skew_on_hot_customer_product_and_day(
    lopsided_stages, tmp_path, monkeypatch
):
    def make_feed_record(record_id: int) -> tuple:
        customer_id = "7" if record_id % 3 else str(record_id)
        row = make_staging_row(
            invoice_no="1" if record_id % 10_000 else "C1", customer_id=customer_id
        )
        return (record_id, datetime(2024, 5, 1), *row)

    # Force the replay to use all shuffle partitions, as it would for a large feed.
    monkeypatch.setattr(replay, "_ROWS_PER_STATE_PARTITION", 1)
    data_dir = write_tables(
        tmp_path, {"transaction_feed": [make_feed_record(i) for i in range(ROW_COUNT)]}
    )
    assert (
        lopsided_stages(get_named_queries()["stream_quick_cancellations"], data_dir)
        == []
    )
