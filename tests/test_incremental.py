"""Test that merges are idempotent and produce the same tables however the feed is batched."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    bag,
    create_df,
    make_staging_row,
    create_star,
)
from tillroll.functions.rules import is_too_long
from tillroll.incremental import merges, restatement
from tillroll.quality.star_checks import audit, require_valid_keys
from tillroll.schemas import FEED, STAR_TABLES
from tillroll.sources.store import Draft, Release, publishing
from tillroll.sources.tables import (
    open_star,
    publish_scratch_copy,
    read_feed,
    read_star_schema,
)


@pytest.fixture
def location(spark, awkward_dir) -> str:
    return publish_scratch_copy(spark, awkward_dir, *STAR_TABLES)


def create_feed_df(spark, *rows: tuple):
    return create_df(
        spark,
        [(record_id, datetime(2024, 6, 1), *row) for record_id, row in enumerate(rows)],
        FEED,
    )


def test_merge_is_idempotent(spark, awkward_dir, location):
    feed_df = read_feed(spark, awkward_dir)
    merges.merge_deliveries(feed_df, location)
    after_first_merge = list(map(bag, open_star(spark, location).tables().values()))

    assert bag(merges.merge_deliveries(feed_df, location)) == bag(
        (name, 0, 0) for name in STAR_TABLES
    )
    assert (
        list(map(bag, open_star(spark, location).tables().values()))
        == after_first_merge
    )


def test_lines_are_appended_once_despite_overlapping_batches_and_interruption(
    spark, awkward_dir, location
):
    feed_df = read_feed(spark, awkward_dir)
    with publishing(spark, location) as draft:
        merges.append_lines(draft, feed_df.filter("record_id < 3000"))
    unpublished_draft = Draft(spark, location)
    merges.append_lines(unpublished_draft, feed_df)
    with publishing(spark, location) as draft:
        merges.append_lines(draft, feed_df.filter("record_id > 2000"))

    lines_df = draft.read("invoice_lines")
    appended_df = draft.read(merges.APPENDED_RECORDS).join(lines_df, "line_id")
    assert_matches_sql(appended_df, awkward_dir, "appended_lines")
    existing_df = lines_df.join(
        draft.read(merges.APPENDED_RECORDS), "line_id", "left_anti"
    )
    assert bag(existing_df) == bag(read_star_schema(spark, awkward_dir).invoice_lines)


def test_undated_record_is_merged_when_invoice_date_arrives(spark, location):
    undated_row = make_staging_row(invoice_no="N", invoice_date=None, customer_id="9")
    for row in (undated_row, make_staging_row(invoice_no="N", customer_id="10")):
        with publishing(spark, location) as draft:
            merges.merge_invoices(draft, create_feed_df(spark, row))
    merged_df = draft.read("invoices").filter("invoice_no = 'N'")
    assert merged_df.collect() == [("N", datetime(2024, 5, 1, 10), "9")]
    assert draft.read("undated_invoices").isEmpty()


def test_merge_preserves_star_schema_constraints(spark, sample_dir):
    location = publish_scratch_copy(spark, sample_dir, *STAR_TABLES)
    too_long_row = make_staging_row(invoice_no="N1", stock_code="S" * 21)
    invalid_df = create_feed_df(
        spark,
        too_long_row,
        make_staging_row(invoice_no="N2", invoice_date="soon"),
        make_staging_row(customer_id="1" * 11),
    )
    feed_df = read_feed(spark, sample_dir).union(
        invalid_df.withColumn("record_id", invalid_df.record_id - 9)
    )
    merges.merge_deliveries(feed_df, location)

    star = open_star(spark, location)
    require_valid_keys(audit(star))
    for name in ("products", "customers", "invoices"):
        assert star.table(name).filter(is_too_long(STAR_TABLES[name].key)).isEmpty()
    quarantined_df = (
        Release(spark, location)
        .read(merges.QUARANTINED_RECORDS)
        .filter("record_id < 0")
    )
    assert bag(quarantined_df.select("reason")) == bag(
        [("stock_code: too_long",), ("customer_id: too_long",)]
    )


def test_pending_line_is_appended_once_when_invoice_date_arrives(spark, location):
    feed_df = create_feed_df(
        spark,
        make_staging_row(invoice_no="N", invoice_date=None, quantity="5"),
        make_staging_row(invoice_no="N"),
    )
    max_line_id = max(
        row.line_id for row in open_star(spark, location).invoice_lines.collect()
    )

    def merge_and_get_lines(batch_df) -> list[tuple]:
        merges.merge_deliveries(batch_df, location)
        lines_df = open_star(spark, location).invoice_lines.filter("invoice_no = 'N'")
        return sorted(
            (row.line_id - max_line_id, row.quantity) for row in lines_df.collect()
        )

    assert merge_and_get_lines(feed_df.filter("record_id = 0")) == []
    assert (
        merge_and_get_lines(feed_df.filter("record_id = 1"))
        == merge_and_get_lines(feed_df)
        == [(1, 5), (2, 1)]
    )
    assert Release(spark, location).read(merges.PENDING_LINES).isEmpty()


def test_new_customers_without_a_country_are_reported(spark, location):
    feed_df = create_feed_df(
        spark,
        make_staging_row(customer_id="new", country=None),
        make_staging_row(customer_id="9", country=None),
    )
    with publishing(spark, location) as draft:
        merges.merge_customers(draft, feed_df)
    assert draft.read("customers_without_country").collect() == [("new",)]


def test_restatement_writes_only_changed_months_and_leaves_none_stale(spark, tmp_path):
    star = create_star(
        spark,
        invoices=[("1", datetime(2024, 1, 5), "7"), ("100", datetime(2024, 5, 5), "7")],
        invoice_lines=[
            (1, "1", "MUG", 1, Decimal(3)),
            (2, "100", "MUG", 1, Decimal(10)),
        ],
    )
    april_row, march_row = (
        make_staging_row(invoice_date=f"2024-0{month}-01 10:00:00", unit_price="1")
        for month in (4, 3)
    )
    restatement.publish_monthly_baseline(star, tmp_path)
    restatement.restate(star, create_feed_df(spark, april_row), tmp_path)
    patch_dir = Release(spark, tmp_path).folders(restatement.MONTHLY_TABLE)[-1]
    assert {row.month for row in spark.read.parquet(patch_dir).collect()} == {
        "2024-04",
        "2024-05",
    }

    for _ in range(2):
        assert bag(
            restatement.restate(
                star, create_feed_df(spark, april_row, march_row), tmp_path
            )
        ) == bag(
            [("2024-01", 3, 3, 0), ("2024-03", 0, 12, 12), ("2024-05", 10, 0, -10)]
        )
