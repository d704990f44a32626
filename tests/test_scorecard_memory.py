"""The scorecard must not hold every model's intermediate results in memory at once."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.awkward import write_tables
from tests.plans import get_broadcast_columns
from tillroll.models.queries import model_scorecard


def test_final_scorecard_plan_has_no_broadcasts(spark, tmp_path):
    tables = {
        "stored_products": [(str(n), "MUG") for n in range(7)],
        "stored_customers": [(str(n), "Norland") for n in range(20)],
        "stored_invoices": [
            (str(n), datetime(2024, 1, 1) + timedelta(3 * n), str(n % 20))
            for n in range(60)
        ],
        "stored_invoice_lines": [
            (n, str(n), str(n % 7), 1, Decimal("2.50")) for n in range(60)
        ],
    }
    scorecard_df = model_scorecard(spark, write_tables(tmp_path, tables))
    assert get_broadcast_columns(scorecard_df) == set()
    assert [row.cases > 0 for row in scorecard_df.collect()] == [True] * 5
