"""Tests for queries on small synthetic inputs with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.awkward import write_tables
from tests.support import bag, make_staging_row
from tillroll.catalogue import get_named_queries

TOP = "Top Customers"
HIGH = "High Value Customers"
MEDIUM = "Medium Value Customers"
LOW = "Low Value Customers"
LOST = "Lost Customers"

# (invoice_no, invoice_date, customer_id, stock_code, quantity, unit_price). February has no sales.
SALES = [
    ("1", "2024-01-05", "a", "MUG", 1, "4"),
    ("1", "2024-01-05", "a", "MUG", 2, "3"),
    ("2", "2024-01-20", "b", "JUG", 2, "5"),
    ("3", "2024-03-10", "a", "MUG", 5, "4"),
    ("3", "2024-03-10", "a", "PEN", 3, "1"),
    ("4", "2024-04-04", "c", "MUG", 5, "3"),
    ("5", "2024-04-10", "c", "CUP", 1, "2"),
]

# Expected RFM (recency, frequency, monetary) scores at the end of January, then at the end of May:
#   a 4 4 4, 5 5 5    b 3 3 3, 4 3 3    c 2 1 2, 3 1 2    d 1 2 1, 2 4 4    e - - -, 1 2 1
PURCHASES = [
    *((f"a{i}", "2024-01-01", "a", "MUG", 1, "20") for i in range(3)),
    *((f"b{i}", "2024-01-02", "b", "MUG", 1, "7") for i in range(2)),
    ("c0", "2024-01-03", "c", "MUG", 1, "5.01"),
    ("d0", "2024-01-04", "d", "MUG", 1, "2"),
    ("d1", "2024-05-01", "d", "MUG", 1, "18"),
    ("e0", "2024-05-02", "e", "MUG", 1, "0.99"),
]


def make_star_rows(sales: list[tuple]) -> dict[str, list[tuple]]:
    countries = {"b": "Unspecified", "c": "Surland"}
    return {
        "stored_products": [(code, None) for code in {sale[3] for sale in sales}],
        "stored_customers": [
            (customer, countries.get(customer, "Norland"))
            for customer in {sale[2] for sale in sales}
        ],
        "stored_invoices": list(
            {
                (invoice_no, datetime.fromisoformat(day), customer)
                for invoice_no, day, customer, *_ in sales
            }
        ),
        "stored_invoice_lines": [
            (i, sale[0], *sale[3:5], Decimal(sale[5])) for i, sale in enumerate(sales)
        ],
    }


def feed(*rows: tuple) -> list[tuple]:
    """Build feed records, including the first one three times to simulate duplicate delivery."""
    records = [(i, datetime(2024, 6, 1), *row) for i, row in enumerate(rows)]
    return records + records[:1] * 2


@pytest.fixture
def result(spark, tmp_path):
    return lambda query_name, **tables: bag(
        get_named_queries()[query_name](spark, write_tables(tmp_path, tables))
    )


def test_segment_summary(result):
    assert result("rfm_segment_summary", **make_star_rows(PURCHASES)) == bag(
        [
            (TOP, 1, 60, 60, 20, 60),
            (MEDIUM, 2, 34, 17, 40, 34),
            (LOW, 1, Decimal("5.01"), Decimal("5.01"), 20, Decimal("5.01")),
            (LOST, 1, Decimal("0.99"), Decimal("0.99"), 20, Decimal("0.99")),
        ]
    )


def test_monthly_snapshots(result):
    january = [(HIGH, 1, 60), (MEDIUM, 1, 14), (LOW, 1, Decimal("5.01")), (LOST, 1, 2)]
    may = [
        (TOP, 1, 60),
        (MEDIUM, 2, 34),
        (LOW, 1, Decimal("5.01")),
        (LOST, 1, Decimal("0.99")),
    ]
    expected = [("2024-01", *row) for row in january] + [
        ("2024-05", *row) for row in may
    ]
    assert result("rfm_monthly_snapshots", **make_star_rows(PURCHASES)) == bag(expected)


def test_segment_transitions(result):
    transitions = [
        (HIGH, TOP, 1),
        (MEDIUM, MEDIUM, 1),
        (LOW, LOW, 1),
        (LOST, MEDIUM, 1),
        ("New", LOST, 1),
    ]
    assert result("rfm_segment_moves", **make_star_rows(PURCHASES)) == bag(transitions)


def test_growth_bridge(result):
    # Two more mugs were sold in March than in January, when the average unit price was 10 / 3.
    expected = [
        ("2024-03", 3, 3, 10, Decimal("6.67"), Decimal("3.33")),
        ("2024-04", -6, 2, 3, 0, -5),
    ]
    assert result("revenue_growth_bridge", **make_star_rows(SALES)) == bag(expected)


def test_rolling_activity(result):
    metrics_by_day = {
        row[0]: row[1:]
        for row in result("rolling_daily_activity", **make_star_rows(SALES))
    }
    expected = {
        date(2024, 1, 11): (0, 10, 10, 1, 1),
        date(2024, 1, 12): (0, 0, 10, 1, 1),
        date(2024, 2, 1): (0, 0, 20, 2, 2),
        date(2024, 2, 2): (0, 0, 10, 1, 2),
        date(2024, 2, 17): (0, 0, 0, 0, 2),
        date(2024, 4, 6): (0, 15, 38, 2, 3),
        date(2024, 4, 10): (2, 17, 17, 1, 3),
    }
    assert (
        len(metrics_by_day) == 97
        and {day: metrics_by_day[day] for day in expected} == expected
    )


def test_revenue_overview(result):
    assert result("revenue_overview", **make_star_rows(SALES)) == bag(
        [
            ("2024-01", "Norland", 10, 3, 1, 1, 10),
            ("2024-03", "Norland", 23, 8, 1, 1, 23),
            ("2024-04", "Surland", 17, 6, 2, 1, Decimal("8.5")),
            ("2024-01", None, 20, 5, 2, 2, 10),
            ("2024-03", None, 23, 8, 1, 1, 23),
            ("2024-04", None, 17, 6, 2, 1, Decimal("8.5")),
            (None, "Norland", 33, 11, 2, 1, Decimal("16.5")),
            (None, "Surland", 17, 6, 2, 1, Decimal("8.5")),
            (None, None, 60, 19, 5, 3, 12),
        ]
    )


def test_month_to_date_growth(result):
    sales = [
        *SALES,
        ("0", "2023-04-10", "a", "MUG", 1, "8"),
        ("00", "2023-03-11", "a", "MUG", 1, "8"),
    ]
    assert result("month_to_date_growth", **make_star_rows(sales)) == bag(
        [
            ("2023-03", 10, 0, None, None),
            ("2023-04", 10, 8, None, None),
            ("2024-01", 10, 10, None, None),
            ("2024-03", 10, 23, None, None),
            ("2024-04", 10, 17, Decimal("-26.09"), Decimal("112.5")),
        ]
    )


def test_abc_classes(result):
    revenues = {
        "P": "79",
        "Q": "7",
        "R": "7",
        "S": "2",
        "T": "2",
        "U": "3",
        "FREE": "0",
        "POSTAGE": "500",
    }
    sales = [
        ("1", "2024-01-01", "a", code, 1, price) for code, price in revenues.items()
    ]
    assert result("product_abc_classes", **make_star_rows(sales)) == bag(
        [("P", 79, 79, "A"), ("Q", 7, 86, "A"), ("R", 7, 93, "B")]
        + [("U", 3, 96, "B"), ("S", 2, 98, "C"), ("T", 2, 100, "C")]
    )


def test_functional_dependencies(result):
    products = [
        ("MUG", "RED"),
        ("MUG", "RED"),
        ("MUG", None),
        ("MUG", "red"),
        ("JUG", "RED"),
        (None, "RED"),
    ]
    rows = [
        make_staging_row(stock_code=code, description=name) for code, name in products
    ] + [make_staging_row(invoice_no="C1")]
    actual = {
        row[:2]: row[2:]
        for row in result("discover_dependencies", raw_transactions=rows)
    }
    assert len(actual) == 56
    assert (
        actual["stock_code", "description"]
        == actual["description", "stock_code"]
        == (2, 1, 2)
    )
    assert actual["invoice_no", "description"] == (1, 1, 2) and actual[
        "stock_code", "country"
    ] == (2, 0, 0)


def test_country_history(result):
    observations = [(1, "B"), (2, "B"), (3, "B"), (3, "A"), (4, None), (5, "B")]
    rows = [
        make_staging_row(invoice_date=f"2024-0{month}-01 00:00:00", country=country)
        for month, country in observations
    ]
    january, march, may = (datetime(2024, month, 1) for month in (1, 3, 5))
    expected = [
        ("7", 1, "B", january, march),
        ("7", 2, "A", march, may),
        ("7", 3, "B", may, None),
    ]
    assert result("customer_country_history", raw_transactions=rows) == bag(expected)


def test_streaming_rfm_metrics(result):
    records = feed(
        make_staging_row(
            invoice_no="3", customer_id="a", quantity="2", unit_price="1.005"
        ),
        make_staging_row(
            invoice_no="9", customer_id="b", invoice_date="2023-01-01 00:00:00"
        ),
        make_staging_row(invoice_no="C9", customer_id="c"),
        make_staging_row(customer_id="d", invoice_date=None),
    )
    assert result(
        "stream_rfm_measures", transaction_feed=records, **make_star_rows(SALES)
    ) == bag(
        [
            ("a", datetime(2024, 5, 1, 10), 2, Decimal("35.02")),
            ("b", datetime(2024, 1, 20), 2, Decimal("12.5")),
            ("c", datetime(2024, 4, 10), 2, 17),
        ]
    )


def test_streaming_product_descriptions(result):
    products = [
        ("MUG", "b"),
        ("MUG", "a"),
        ("MUG", None),
        ("JUG", "a"),
        ("JUG", None),
        ("JUG", None),
    ]
    records = feed(
        *(
            make_staging_row(stock_code=code, description=name)
            for code, name in products
        ),
        make_staging_row(invoice_no="C1"),
    )
    expected = [("MUG", "a", 1, 3), ("JUG", None, 2, 3)]
    assert result("stream_product_descriptions", transaction_feed=records) == bag(
        expected
    )
