"""Test the data quality checks on inputs small enough to verify by hand. All defects are synthetic."""

from datetime import datetime
from decimal import Decimal

from tests.support import (
    bag,
    create_df,
    make_staging_row,
    create_staging_df,
    create_star,
)
from tillroll.quality.export_checks import repeated_exports
from tillroll.quality.identities import key_variants
from tillroll.quality.reconciliation import revenue_reconciliation
from tillroll.quality.star_checks import audit
from tillroll.schemas import EXPORT_ARCHIVE, Star
from tillroll.star.writers import rebuild_facts


def test_audit_counts_violating_rows_per_constraint(spark):
    day, price = datetime(2024, 5, 1), Decimal(1)
    star = create_star(
        spark,
        products=[("MUG", None)] * 3 + [(None, "NAMELESS")],
        customers=[("7", None), ("7", "Norland")],
        invoices=[
            ("1", day, "7"),
            ("1", day, "7"),
            ("2", None, "gone"),
            ("3", day, None),
        ],
        invoice_lines=[
            (1, "1", "MUG", 1, price),
            (1, "9", "JUG", 1, price),
            (None, "9", None, None, price),
        ],
    )
    audit_df = audit(star)
    assert audit_df.count() == 18
    assert bag(audit_df.filter("violating_rows > 0")) == bag(
        [
            ("products", "primary_key", "stock_code", 3),
            ("products", "not_null", "stock_code", 1),
            ("customers", "primary_key", "customer_id", 1),
            ("customers", "not_null", "country", 1),
            ("invoices", "primary_key", "invoice_no", 1),
            ("invoices", "foreign_key", "customer_id", 1),
            ("invoices", "not_null", "invoice_date", 1),
            ("invoices", "not_null", "customer_id", 1),
            ("invoice_lines", "primary_key", "line_id", 2),
            ("invoice_lines", "foreign_key", "invoice_no", 2),
            ("invoice_lines", "foreign_key", "stock_code", 1),
            ("invoice_lines", "not_null", "line_id", 1),
            ("invoice_lines", "not_null", "stock_code", 1),
            ("invoice_lines", "not_null", "quantity", 1),
        ]
    )


def test_reconciliation_balances_after_migration_and_detects_missing_line(
    spark, tmp_path
):
    staging_df = create_staging_df(
        spark,
        make_staging_row(unit_price="2.345"),
        make_staging_row(unit_price="10", invoice_date="2024-06-01 00:00:00"),
        make_staging_row(unit_price="20", invoice_date="soon"),
        make_staging_row(unit_price="4", stock_code=None),
    )
    star = rebuild_facts(staging_df, str(tmp_path))
    assert bag(revenue_reconciliation(staging_df, star)) == bag(
        [
            (
                "2024-05",
                Decimal("6.345"),
                -4,
                Decimal("0.005"),
                30,
                Decimal("32.35"),
                0,
            ),
            ("2024-06", 10, 0, 0, -10, 0, 0),
            (None, 20, 0, 0, -20, 0, 0),
        ]
    )
    incomplete_star = Star.of(
        invoices=star.invoices,
        invoice_lines=star.invoice_lines.filter("unit_price != 10"),
    )
    unexplained_df = revenue_reconciliation(staging_df, incomplete_star).filter(
        "unexplained != 0"
    )
    assert unexplained_df.select("month", "unexplained").collect() == [("2024-05", -10)]


def test_key_variants_map_to_most_frequent_spelling(spark):
    rows = [
        make_staging_row(),
        make_staging_row(),
        make_staging_row(stock_code="mug ", customer_id="7.0"),
        make_staging_row(customer_id="70"),
    ]
    assert bag(key_variants(create_staging_df(spark, *rows))) == bag(
        [("stock_code", "mug ", "MUG", 1), ("customer_id", "7.0", "7", 1)]
    )


def test_only_byte_identical_exports_are_duplicates(spark):
    exports_df = create_df(
        spark, [("b", "é\n"), ("a", "é\n"), ("c", "é\r\n")], EXPORT_ARCHIVE
    )
    assert repeated_exports(exports_df).collect() == [("b", "a", 2, 3)]
