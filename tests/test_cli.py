"""End-to-end tests for the CLI, from loading exports to running queries."""

from datetime import datetime

import pytest

from tests.awkward import to_csv_text
from tests.support import assert_matches_sql, create_df, make_staging_row
from tillroll.catalogue import get_named_queries
from tillroll.cli import main
from tillroll.plans import extracts
from tillroll.schemas import FEED, STAGING_COLUMNS, STAGING_TABLE
from tillroll.sources.store import Release
from tillroll.sources.tables import table_path


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands @name to tmp_path/name and returns stdout without spaces."""

    def run_command(*args: str) -> str:
        main([str(tmp_path / arg[1:]) if arg.startswith("@") else arg for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_jobs_run_end_to_end(spark, tmp_path, run):
    (tmp_path / "exports").mkdir()
    csv_text = to_csv_text(
        [STAGING_COLUMNS, make_staging_row(), make_staging_row(stock_code="JUG")]
    )
    (tmp_path / "exports" / "a.csv").write_text(csv_text)
    feed_rows = [
        (1, datetime(2024, 5, 2), *make_staging_row(invoice_no="101", quantity="4"))
    ]
    create_df(spark, feed_rows, FEED).write.parquet(str(tmp_path / "feed"))

    assert "|a.csv|loaded|2|0|" in run("load", "@exports", "@staging")
    assert "total_number_of_rows|2" in run("profile", "@staging", "@report")
    assert "|invoice_lines|2|" in run("migrate", "@staging", "@star")
    assert "|2|" in run("sql", "@staging", "SELECT count(*) FROM non_cancelled_orders")
    assert "|5.000000|0.000000|\n" in run("reconcile", "@staging", "@star")
    assert "|2024-05|5.00|15.00|10.00|" in run("restate", "@feed", "@star", "@revenue")
    run("stream", "measures", "@feed", "@measures", "--history", "@star")
    assert "|2|15.00|" in run("sql", "@measures", "SELECT * FROM rfm_measures")
    assert "|invoices|1|0|" in run("merge", "@feed", "@star")
    run("audit", "@star")
    uncompacted_count = run("tables", "@star").count("write_id")
    run("compact", "@star")
    assert run("tables", "@star").count("write_id") == uncompacted_count - 4
    assert "|revenue_trends|1|15.00|" in run("marts", "@star", "@marts")
    assert "|revenue_trends|false|" in run("status", "@star", "@marts")
    run("migrate", "@staging", "@star")
    assert "|revenue_trends|true|" in run("status", "@star", "@marts")
    assert "|revenue_trends|1|0|0|0|15.00|15.00|" in run(
        "merge", "@feed", "@star", "--marts", "@marts"
    )
    assert "|revenue_trends|false|" in run("status", "@star", "@marts")
    assert "|MUG|REDMUG|5|12.50|" in run("query", "top_products_by_revenue", "@star")


def test_every_query_is_listed_with_a_description(run):
    descriptions = dict(line.split(":", 1) for line in run("queries").splitlines())
    assert set(descriptions) == set(get_named_queries()) and all(descriptions.values())
    assert "wholepercents" in run("queries", "cohort_retention").replace("\n", "")


def test_audit_fails_on_key_violations(awkward_dir, run):
    with pytest.raises(SystemExit, match="invoice_lines.stock_code"):
        run("audit", awkward_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("country-history", extracts.HISTORY_TABLE),
        ("cancellations", extracts.MATCHES_TABLE),
    ],
)
def test_extracts_are_published_to_output_path(
    spark, tmp_path, awkward_dir, run, name, table
):
    run("extract", name, table_path(awkward_dir, STAGING_TABLE), "@output")
    assert_matches_sql(
        Release(spark, tmp_path / "output").read(table), awkward_dir, table
    )


def test_saved_result_ignores_row_limit(spark, tmp_path, awkward_dir, run):
    run("--rows", "1", "query", "duplicate_line_keys", awkward_dir, "--save", "@result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), awkward_dir, "duplicate_line_keys"
    )
