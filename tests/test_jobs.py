"""Test batch job outputs and behaviour on rerun, interruption and failure."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.awkward import to_csv_text, write_tables
from tests.support import (
    assert_matches_sql,
    bag,
    create_df,
    load_with_csv_reader,
    make_staging_row,
    create_staging_df,
    get_reference_rows,
)
from tillroll.incremental.merges import merge_deliveries
from tillroll.plans import refresh as refresh_job
from tillroll.plans.marts import (
    CONTROL_COLUMNS,
    MART_VIEWS,
    publish_marts,
    register_marts,
)
from tillroll.plans.migrate import AUDIT_TABLE, MigrationStopped, migrate
from tillroll.plans.profile import profile
from tillroll.plans.queries import refresh_from_exports
from tillroll.quality.star_checks import KeyConstraintError
from tillroll.schemas import FEED, STAGING_COLUMNS, STAGING_TABLE, SchemaMismatch
from tillroll.sources.store import Release, publish_table
from tillroll.sources.tables import open_star, publish_scratch_copy, table_path
from tillroll.star import normalise
from tillroll.star.queries import build_invoice_lines
from tillroll.star.writers import CUSTOMERS_WITHOUT_COUNTRY, UNDATED_INVOICES


@pytest.fixture
def stage(spark, tmp_path):
    """Return a function that publishes rows as the staging table and returns its path."""

    def publish_staging(*rows: tuple) -> str:
        publish_table(
            create_staging_df(spark, *rows), tmp_path / "staging", STAGING_TABLE
        )
        return str(tmp_path / "staging")

    return publish_staging


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_fact_line_ids_are_consecutive(spark, data_dir):
    lines_df = build_invoice_lines(spark, data_dir)
    assert_matches_sql(lines_df.drop("line_id"), data_dir, "fact_lines")
    assert sorted(row.line_id for row in lines_df.collect()) == list(
        range(1, lines_df.count() + 1)
    )


def test_fact_lines_are_unchanged_when_undated_invoices_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(normalise, "MAX_BROADCAST_INVOICES", 0)
    assert_matches_sql(
        build_invoice_lines(spark, awkward_dir).drop("line_id"),
        awkward_dir,
        "fact_lines",
    )


def test_profile_writes_all_reports_and_registers_view(spark, awkward_dir, output):
    profile(spark, table_path(awkward_dir, STAGING_TABLE), output)
    report = Release(spark, output)
    assert len(list(report)) == 5
    for name in report:
        assert_matches_sql(report.read(name), awkward_dir, name)
    assert_matches_sql(
        spark.table("non_cancelled_orders"), awkward_dir, "non_cancelled_orders"
    )


def test_migration_builds_star_schema_and_quarantines_invalid_rows(
    spark, stage, output
):
    too_long_row = make_staging_row(customer_id="1" * 11)
    bad_type_row = make_staging_row(quantity="1.5", unit_price="100000000")
    undated_row = make_staging_row(
        invoice_no="101", invoice_date="soon", customer_id="8", country=None
    )
    staging_path = stage(
        make_staging_row(customer_id="9", unit_price="2.345"),
        make_staging_row(
            customer_id="10", unit_price="0.001", invoice_date="2024-04-30 09:00:00"
        ),
        make_staging_row(stock_code="JUG", customer_id=None),
        make_staging_row(invoice_no="C100", stock_code="GONE", quantity="x"),
        too_long_row,
        bad_type_row,
        undated_row,
    )
    migrate(spark, staging_path, output)
    row_counts = dict(migrate(spark, staging_path, output).collect())
    star = Release(spark, output)

    assert row_counts == {
        "products": 2,
        "customers": 4,
        "invoices": 1,
        "invoice_lines": 2,
    }
    assert star.read("invoices").collect() == [("100", datetime(2024, 4, 30, 9), "9")]
    prices = {row.unit_price for row in star.read("invoice_lines").collect()}
    assert prices == {Decimal("2.35"), Decimal("0.00")}
    assert bag(star.read("quarantine")) == bag(
        [
            (*too_long_row, "customer_id: too_long"),
            (*bad_type_row, "quantity: bad_type, unit_price: bad_type"),
            (*undated_row, "invoice_date: bad_type"),
        ]
    )
    assert star.read(UNDATED_INVOICES).collect() == [("101", "8")]
    assert star.read(CUSTOMERS_WITHOUT_COUNTRY).collect() == [("8",)]
    violations_df = star.read(AUDIT_TABLE).filter("violating_rows > 0")
    assert violations_df.collect() == [("customers", "not_null", "country", 1)]


def test_restart_skips_completed_tables(spark, stage, output, monkeypatch):
    migrate(spark, stage(make_staging_row(customer_id="stale")), output)
    staging_path = stage(make_staging_row(), make_staging_row(stock_code="JUG"))
    with pytest.raises(MigrationStopped):
        migrate(
            spark, staging_path, output, stop_before=lambda table: table == "invoices"
        )
    assert open_star(spark, output).customers.first().customer_id == "stale"

    monkeypatch.delattr(normalise, "products")
    monkeypatch.delattr(normalise, "customers")
    migrate(spark, staging_path, output)

    assert [table.count() for table in open_star(spark, output).tables().values()] == [
        2,
        1,
        1,
        2,
    ]
    assert open_star(spark, output).customers.first().customer_id == "7"


def test_restart_rebuilds_tables_if_staging_changed(spark, stage, output):
    with pytest.raises(MigrationStopped):
        migrate(
            spark,
            stage(make_staging_row()),
            output,
            stop_before=lambda table: table == "invoices",
        )
    migrate(spark, stage(make_staging_row(stock_code="JUG")), output)
    assert open_star(spark, output).products.collect() == [("JUG", "RED MUG")]


def test_feed_can_be_merged_again_after_full_refresh(spark, stage, output):
    staging_path = stage(make_staging_row())
    feed_df = create_df(
        spark, [(1, datetime(2024, 5, 2), *make_staging_row(invoice_no="101"))], FEED
    )
    for _ in range(2):
        migrate(spark, staging_path, output)
        merge_deliveries(feed_df, output)
        assert open_star(spark, output).invoice_lines.count() == 2


def test_key_violations_block_publishing(spark, stage, output, monkeypatch):
    monkeypatch.setattr(
        normalise, "products", lambda df: df.select("stock_code", "description")
    )
    with pytest.raises(KeyConstraintError, match="products.stock_code"):
        migrate(spark, stage(make_staging_row(), make_staging_row()), output)
    assert not list(Release(spark, output))


def test_migration_rejects_staging_schema_mismatch(spark, tmp_path, output):
    create_staging_df(spark, make_staging_row()).drop("country").write.parquet(
        str(tmp_path / "narrow")
    )
    with pytest.raises(SchemaMismatch, match="country should be string but is missing"):
        migrate(spark, str(tmp_path / "narrow"), output)


def test_marts_are_published_and_registered_in_catalog(spark, awkward_dir, output):
    assert bag(publish_marts(spark, awkward_dir, output)) == bag(
        publish_marts(spark, awkward_dir, output)
    )
    spark.sql("CREATE DATABASE IF NOT EXISTS dashboards")
    register_marts(spark, output, "dashboards")
    for name in CONTROL_COLUMNS:
        assert_matches_sql(
            spark.newSession().table(f"dashboards.{name}"), awkward_dir, name
        )
    for name in MART_VIEWS:
        assert_matches_sql(spark.table(name), awkward_dir, name)


def test_marts_reject_star_schema_with_wrong_column_types(spark, awkward_dir, output):
    location = publish_scratch_copy(
        spark, awkward_dir, "products", "customers", "invoices", "invoice_lines"
    )
    lines_df = open_star(spark, location).invoice_lines
    publish_table(
        lines_df.withColumn("unit_price", lines_df.unit_price.cast("double")),
        location,
        "invoice_lines",
    )
    with pytest.raises(SchemaMismatch, match="unit_price"):
        publish_marts(spark, location, output)


def test_refresh_matches_reference_pipeline(spark, data_dir, tmp_path):
    staging_rows, _ = load_with_csv_reader(
        spark.read.parquet(table_path(data_dir, "export_files")).collect()
    )
    staging_dir = write_tables(tmp_path / "loaded", {STAGING_TABLE: staging_rows})
    star_tables = {
        "stored_customers": get_reference_rows(staging_dir, "customer_dimension"),
        "stored_invoices": get_reference_rows(staging_dir, "invoice_headers"),
        "stored_invoice_lines": [
            (n, *line)
            for n, line in enumerate(get_reference_rows(staging_dir, "fact_lines"))
        ],
    }
    star_dir = write_tables(tmp_path / "migrated", star_tables)
    assert_matches_sql(
        refresh_from_exports(spark, data_dir), star_dir, "rfm_segment_summary"
    )


def test_refresh_aborts_on_stage_failure_and_resumes_on_rerun(
    spark, tmp_path, output, monkeypatch
):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "a.csv").write_text(
        to_csv_text([STAGING_COLUMNS, make_staging_row()])
    )

    def fail(*args):
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(refresh_job, "write_star", fail)
        refresh_job.refresh(spark, str(exports_dir), output)
    assert (
        not list(Release(spark, output))
        and not (tmp_path / "output" / "revenue_trends").exists()
    )

    monkeypatch.setattr(refresh_job, "write_staging", fail)
    monkeypatch.setattr(refresh_job, "write_profile", fail)
    summary_df = refresh_job.refresh(spark, str(exports_dir), output)
    assert summary_df.collect() == [
        ("Lost Customers", 1, Decimal("2.50"), Decimal("2.50"), 100, 100)
    ]
    published_tables = set(Release(spark, output))
    assert {
        STAGING_TABLE,
        "headline_figures",
        "invoice_lines",
        *CONTROL_COLUMNS,
    } <= published_tables
