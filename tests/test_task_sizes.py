"""Test that the number of fact rows per task stays bounded as the table grows."""

from datetime import datetime
from decimal import Decimal

from tests.awkward import write_tables
from tests.event_log import get_shuffle_read_counts
from tests.support import assert_matches_sql
from tillroll.analysis.queries import product_performance
from tillroll.operators import frames
from tillroll.session import configured


def test_product_performance_scales_task_count_with_row_count(
    spark, event_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 500, raising=False)
    tables = {
        "stored_products": [(str(n), "MUG") for n in range(101)],
        "stored_invoices": [
            (str(n), datetime(2024, 5, 1), str(n % 997)) for n in range(2000)
        ],
        "stored_invoice_lines": [
            (n, str(n // 5), str(n % 101), n % 7, Decimal("2.50"))
            for n in range(10_000)
        ],
    }
    data_dir = write_tables(tmp_path, tables)

    def action() -> None:
        assert_matches_sql(
            product_performance(spark, data_dir), data_dir, "product_performance"
        )

    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            max(map(max, get_shuffle_read_counts(spark, event_folder, action))) < 1000
        )
        assert frames.get_shuffle_partitions(spark) == 2
