"""Tests for the analysis functions on small inputs with hand-calculated results."""

from datetime import datetime
from decimal import Decimal

from tests.support import (
    bag,
    create_df,
    make_staging_row,
    create_staging_df,
    create_star,
)
from tillroll.analysis import cohorts, revenue, rfm
from tillroll.analysis.prices import price_outliers
from tillroll.profiling import reports
from tillroll.schemas import Star


def create_star_from_sales(spark, *sales: tuple) -> Star:
    """Create a star schema with one invoice per (customer, date, amount). A None amount adds no invoice lines."""
    customers, invoices, lines = set(), [], []
    for invoice_no, (customer_id, invoice_date, amount) in enumerate(sales):
        customers.add((customer_id, "Norland"))
        invoices.append(
            (str(invoice_no), datetime.fromisoformat(invoice_date), customer_id)
        )
        if amount is not None:
            lines.append((invoice_no, str(invoice_no), "MUG", 1, Decimal(amount)))
    return create_star(
        spark, customers=customers, invoices=invoices, invoice_lines=lines
    )


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    staging_df = create_staging_df(
        spark,
        *(
            make_staging_row(invoice_no=number)
            for number in ("C1", "c1", " C1", "", None)
        )
    )
    assert {
        row.invoice_no for row in reports.register_live_view(staging_df).collect()
    } == {"c1", " C1", ""}


def test_months_are_padded_and_in_calendar_order(spark):
    august_row = make_staging_row(invoice_date="2024-08-01 00:00:00")
    staging_df = create_staging_df(
        spark, august_row, make_staging_row(), make_staging_row(country="Unspecified")
    )
    assert [row[:3] for row in reports.monthly_profile(staging_df).collect()] == [
        ("2024", "May      ", Decimal("2.50")),
        ("2024", "August   ", Decimal("2.50")),
    ]


def test_country_breakdown_includes_unspecified_unless_filtered(spark):
    staging_df = create_staging_df(
        spark, make_staging_row(), make_staging_row(country="Unspecified", quantity="2")
    )
    assert [row.country for row in reports.country_breakdown(staging_df).collect()] == [
        "Unspecified",
        "Norland",
    ]
    assert reports.country_breakdown(staging_df, known_countries_only=True).count() == 1


def test_rfm_scores_for_three_customers(spark):
    star = create_star_from_sales(
        spark,
        ("9", "2024-01-10 23:59", 5),
        ("10", "2024-01-10", 5),
        ("8", "2024-01-01", 1),
        ("7", "2024-01-12", None),
    )
    rfm_df = rfm.with_scores(rfm.measures(star))
    scores_df = rfm_df.select("customer_id", "recency", "r_score", "f_score", "m_score")
    assert bag(scores_df) == bag(
        [("10", 3, 1, 1, 2), ("9", 3, 2, 3, 3), ("8", 12, 3, 2, 1)]
    )
    standard_rfm_df = rfm.with_scores(rfm.measures(star), recent_scores_high=True)
    assert dict(standard_rfm_df.select("customer_id", "r_score").collect()) == {
        "8": 1,
        "10": 2,
        "9": 3,
    }


def test_segment_bounds(spark):
    expected = {
        14: "Top",
        13: "High",
        11: "High",
        10: "Medium",
        8: "Medium",
        7: "Low",
        5: "Low",
        4: "Lost",
    }
    scores_df = create_df(
        spark,
        [(total, 0, 0) for total in expected],
        "r_score int, f_score int, m_score int",
    )
    labelled_rows = scores_df.select("r_score", rfm.segment_label()).collect()
    assert {total: label.split()[0] for total, label in labelled_rows} == expected


def test_retention_is_truncated_to_whole_percent_and_limited_to_twelve_months(spark):
    first_orders = [(customer_id, "2020-12-31", None) for customer_id in "abc"]
    repeat_orders = [
        ("a", "2021-02-01", None),
        ("b", "2021-02-02", None),
        ("a", "2021-12-31", None),
        ("a", "2022-01-01", None),
    ]
    assert bag(
        cohorts.cohort_retention(
            create_star_from_sales(spark, *first_orders, *repeat_orders).invoices
        )
    ) == bag(
        [("2020-12", 3, 0, 3, 100), ("2020-12", 3, 2, 2, 66), ("2020-12", 3, 12, 1, 33)]
    )


def test_retention_matrix_has_zero_for_inactive_months_and_null_for_future_months(
    spark,
):
    orders = [
        ("a", "2024-01-05", None),
        ("b", "2024-01-06", None),
        ("a", "2024-03-01", None),
    ]
    matrix_df = cohorts.build_retention_matrix(
        create_star_from_sales(spark, *orders).invoices
    )
    assert matrix_df.collect() == [("2024-01", 2, 0, 50, *[None] * 10)]


def test_growth_skips_empty_months_and_is_null_after_zero_revenue(spark):
    monthly_revenue = {
        "2024-01-01": 100,
        "2024-03-01": 150,
        "2024-04-01": 0,
        "2024-05-01": 10,
    }
    star = create_star_from_sales(
        spark, *(("a", day, amount) for day, amount in monthly_revenue.items())
    )
    assert revenue.revenue_trends(star).collect() == [
        ("2024-01", 100, 100, None),
        ("2024-03", 150, 250, 50),
        ("2024-04", 0, 250, -100),
        ("2024-05", 10, 260, None),
    ]


def test_price_at_exactly_five_times_lower_median_is_not_an_outlier(spark):
    prices = ["0", "0.39", "0.40", "2", "2", "2", "3", "3", "3", "10", "10.01"]
    star = create_star_from_sales(
        spark, *(("a", "2024-01-01", price) for price in prices)
    )
    assert bag(
        price_outliers(star.invoice_lines).select(
            "unit_price", "median_price", "direction"
        )
    ) == bag([(Decimal("0.39"), 2, "low"), (Decimal("10.01"), 2, "high")])
