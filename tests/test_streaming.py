"""Streaming tests for late data, duplicates and crash recovery. See test_against_sql for final results."""

import os
import time
from datetime import date, datetime, timedelta
from functools import partialmethod
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.awkward import to_csv_text
from tests.support import assert_matches_sql, bag, create_df, make_staging_row
from tillroll.plans.load import LOG_TABLE, load
from tillroll.schemas import FEED, STAGING_COLUMNS, STAGING_TABLE, STAR_TABLES
from tillroll.session import configured
from tillroll.sources.store import Draft, Release
from tillroll.sources.tables import read_feed, read_star_schema
from tillroll.streaming import customers, entities, ingest, monitors, sessions
from tillroll.streaming.sources import read_deliveries


def backdate_file(file: Path, days: int) -> None:
    timestamp = time.time() - days * 86_400
    os.utime(file, (timestamp, timestamp))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to an inbox, runs a job to completion and returns its tables."""
    inbox = str(tmp_path / "inbox")
    location = str(tmp_path / "tables")

    def run(job, df) -> Release:
        df.coalesce(1).write.parquet(inbox, mode="append")
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            job(read_deliveries(spark, inbox, df.schema), location).awaitTermination()
        return Release(spark, location)

    return run


@pytest.fixture
def records(spark):
    """Return a factory for feed records with unique IDs, sent on the default staging row's date."""
    ids = count()
    return lambda *rows: create_df(
        spark, [(next(ids), datetime(2024, 5, 1, 10), *row) for row in rows], FEED
    )


@pytest.fixture
def crashing(monkeypatch):
    """Return a helper that runs a step twice, failing its batch just before and then just after publishing."""
    publish = Draft.publish

    def failing_publish(draft: Draft, fail_after_publish: bool) -> None:
        if fail_after_publish:
            publish(draft)
        raise OSError("made to fail")

    def run(step) -> None:
        for fail_after_publish in (False, True):
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="made to fail"
            ):
                patched.setattr(
                    Draft, "publish", partialmethod(failing_publish, fail_after_publish)
                )
                step()

    return run


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (ingest.stage_feed, ingest.FEED_TABLE, "staged_feed"),
        (monitors.monitor_quality, monitors.QUALITY_TABLE, "hourly_quality"),
        (
            monitors.track_hourly_revenue,
            monitors.REVENUE_TABLE,
            "hourly_country_revenue",
        ),
        (
            monitors.flag_quick_cancellations,
            monitors.ALERT_TABLE,
            "quick_cancellations",
        ),
        (entities.track_invoices, entities.INVOICE_TABLE, "feed_invoice_totals"),
        (
            entities.track_descriptions,
            entities.PRODUCT_TABLE,
            "feed_product_descriptions",
        ),
        (sessions.track_sessions, sessions.SESSION_TABLE, "order_sessions"),
        (customers.track_measures, customers.MEASURES_TABLE, "current_rfm_measures"),
        (customers.track_retention, customers.RETENTION_TABLE, "cohort_retention"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, deliver, crashing, job, table, statement
):
    star = read_star_schema(spark, awkward_dir)
    source_df = (
        star.invoices
        if job is customers.track_retention
        else read_feed(spark, awkward_dir)
    )
    if job is customers.track_measures:
        customers.seed_measures(star, str(tmp_path / "tables"))
    bucket = pmod(F.hash(source_df.columns[0]), lit(10))

    deliver(job, source_df.filter(bucket < 3))
    crashing(lambda: deliver(job, source_df.filter(bucket.between(2, 6))))
    result = (
        deliver(job, source_df)
        .read(table)
        .drop("exact_revenue", *sessions.WEEK_COLUMNS)
    )
    assert_matches_sql(result, awkward_dir, statement)


def test_exports_load_exactly_once_after_crash_regardless_of_file_age(
    spark, tmp_path, crashing
):
    inbox = tmp_path / "inbox"
    location = str(tmp_path / "tables")
    inbox.mkdir()

    def ingest_export(invoice_no: str, days_old: int = 0) -> None:
        (inbox / f"{invoice_no}.csv").write_text(
            to_csv_text([STAGING_COLUMNS, make_staging_row(invoice_no=invoice_no)])
        )
        backdate_file(inbox / f"{invoice_no}.csv", days_old)
        ingest.load_exports(spark, str(inbox), location).awaitTermination()

    ingest_export("1")
    crashing(lambda: ingest_export("2"))
    ingest_export("3", days_old=365)
    tables = Release(spark, location)
    assert bag(tables.read(STAGING_TABLE).select("invoice_no")) == bag("123")
    assert tables.read(LOG_TABLE).count() == 3


def test_stages_year_old_feed_file(spark, tmp_path, deliver, records):
    deliver(ingest.stage_feed, records(make_staging_row()))
    records(make_staging_row(), make_staging_row()).coalesce(1).write.parquet(
        str(tmp_path / "inbox" / "old")
    )
    for file in (tmp_path / "inbox" / "old").iterdir():
        backdate_file(file, 365)
    assert (
        deliver(ingest.stage_feed, records(make_staging_row()))
        .read(ingest.FEED_TABLE)
        .count()
        == 4
    )


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (sessions.track_sessions, sessions.SESSION_TABLE, 3),
        (monitors.flag_quick_cancellations, monitors.ALERT_TABLE, 1),
    ],
    ids=["sessions", "cancellations"],
)
def test_late_record_reads_only_nearby_week_partitions(
    tmp_path, deliver, records, job, table, rows
):
    deliver(
        job,
        records(
            *(
                make_staging_row(invoice_date=f"2024-0{month}-15 10:00:00")
                for month in (1, 5, 9)
            )
        ),
    )
    late_week = (date(2024, 1, 15) - date(1970, 1, 1)).days // 7
    files = (tmp_path / "tables").rglob("*week=*/*.parquet")
    other_week_files = {
        file: file.read_bytes()
        for file in files
        if not file.parent.name.endswith(f"={late_week}")
    }
    assert len(other_week_files) >= 2

    # Corrupt the other partitions so that the batch fails if it reads any of them.
    for file in other_week_files:
        file.write_bytes(b"not parquet")
    cancellation = make_staging_row(invoice_no="C1", invoice_date="2024-01-15 10:10:00")
    tables = deliver(
        job, records(cancellation, make_staging_row(invoice_date="2024-01-15 10:20:00"))
    )
    for file, content in other_week_files.items():
        file.write_bytes(content)
    assert tables.read(table).count() == rows


def test_stream_fails_when_checkpoint_is_missing(deliver, records, tmp_path):
    deliver(ingest.stage_feed, records(make_staging_row()))
    (tmp_path / "tables" / "_checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="restore the checkpoint"):
        deliver(ingest.stage_feed, records(make_staging_row()))


def test_late_record_merges_two_sessions(deliver, records):
    def make_row_at(time_of_day: str, invoice_no: str) -> tuple:
        return make_staging_row(
            invoice_date=f"2024-05-01 {time_of_day}", invoice_no=invoice_no
        )

    initial_df = records(
        make_row_at("10:00:00", "1"),
        make_row_at("11:00:00", "1"),
        make_row_at("11:30:01", "2"),
    )
    initial_tables = deliver(sessions.track_sessions, initial_df)
    assert initial_tables.read(sessions.SESSION_TABLE).count() == 3
    updated_tables = deliver(
        sessions.track_sessions, records(make_row_at("10:30:00", "3"))
    )
    assert bag(
        updated_tables.read(sessions.SESSION_TABLE).drop(*sessions.WEEK_COLUMNS)
    ) == bag(
        [
            ("7", datetime(2024, 5, 1, 10), datetime(2024, 5, 1, 11), 3, 2),
            (
                "7",
                datetime(2024, 5, 1, 11, 30, 1),
                datetime(2024, 5, 1, 11, 30, 1),
                1,
                1,
            ),
        ]
    )


def test_late_records_merge_into_middle_of_multi_week_session(deliver, records):
    timestamps = [
        datetime(2024, 5, 1) + timedelta(minutes=30 * step) for step in range(1200)
    ]

    def make_records_at(*event_times: datetime):
        return records(*(make_staging_row(invoice_date=str(ts)) for ts in event_times))

    # The gap falls at midnight on a week boundary.
    gap_ts = timestamps[48]
    initial_tables = deliver(
        sessions.track_sessions,
        make_records_at(*(ts for ts in timestamps if ts != gap_ts)),
    )
    assert initial_tables.read(sessions.SESSION_TABLE).count() == 2
    updated_tables = deliver(
        sessions.track_sessions, make_records_at(gap_ts, timestamps[600])
    )
    sessions_df = updated_tables.read(sessions.SESSION_TABLE).drop(
        *sessions.WEEK_COLUMNS
    )
    assert sessions_df.collect() == [("7", timestamps[0], timestamps[-1], 1201, 1)]


def test_earlier_invoice_reassigns_customer_and_removes_stale_cohort(spark, deliver):
    schema = STAR_TABLES["invoices"].schema
    deliver(
        customers.track_retention,
        create_df(spark, [("2", datetime(2024, 3, 1), "7")], schema),
    )
    tables = deliver(
        customers.track_retention,
        create_df(spark, [("1", datetime(2024, 1, 1), "7")], schema),
    )
    retention = tables.read(customers.RETENTION_TABLE)
    assert bag(retention) == bag([("2024-01", 1, 0, 1, 100), ("2024-01", 1, 2, 1, 100)])


def test_flags_cancellation_that_arrives_before_its_sale(deliver, records):
    timestamps = ("2024-05-01 09:59:59", "2024-05-02 10:00:00", "2024-05-02 10:00:01")
    cancellations = records(
        *(make_staging_row(invoice_no="C1", invoice_date=ts) for ts in timestamps)
    )
    deliver(monitors.flag_quick_cancellations, cancellations)
    alerts = deliver(
        monitors.flag_quick_cancellations, records(make_staging_row())
    ).read(monitors.ALERT_TABLE)
    assert [row[:2] for row in alerts.collect()] == [(3, 1)]


def test_routes_late_and_future_dated_sales_to_side_table(deliver, records):
    timestamps = (
        "2024-04-30 09:59:59",
        "2024-04-30 10:00:00",
        "2024-05-02 10:00:00",
        "2024-05-02 10:00:01",
    )
    tables = deliver(
        monitors.track_hourly_revenue,
        records(*(make_staging_row(invoice_date=ts) for ts in timestamps)),
    )
    assert {
        row.record_id for row in tables.read(monitors.UNTIMELY_TABLE).collect()
    } == {0, 3}
    assert tables.read(monitors.REVENUE_TABLE).count() == 2


def test_staged_feed_is_partitioned_by_sent_date(deliver, records):
    files = (
        deliver(ingest.stage_feed, records(make_staging_row()))
        .read(ingest.FEED_TABLE)
        .inputFiles()
    )
    assert files and all("/sent_date=2024-05-01/" in file for file in files)


def test_streaming_load_resumes_from_batch_load_and_matches_full_load(spark, tmp_path):
    inbox = tmp_path / "inbox"
    location = str(tmp_path / "streamed")
    inbox.mkdir()

    def write_exports(*invoice_numbers: str) -> None:
        for invoice_no in invoice_numbers:
            content = to_csv_text(
                [STAGING_COLUMNS, make_staging_row(invoice_no=invoice_no), ["short"]]
            )
            (inbox / f"{invoice_no}.csv").write_text(content)

    write_exports("1")
    load(spark, inbox, location)
    write_exports("2", "3 & 4")
    write_exports("_hidden")
    (inbox / "empty.csv").touch()
    ingest.load_exports(
        spark, str(inbox), location, files_per_batch=2
    ).awaitTermination()
    write_exports("5")
    ingest.load_exports(spark, str(inbox), location).awaitTermination()

    load(spark, inbox, str(tmp_path / "batch"))
    stream_tables = Release(spark, location)
    batch_tables = Release(spark, tmp_path / "batch")
    for table in (STAGING_TABLE, LOG_TABLE):
        assert bag(stream_tables.read(table)) == bag(batch_tables.read(table))
