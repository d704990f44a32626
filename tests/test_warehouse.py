"""Test that marts refresh after merges and that SQL tables and views reflect loads and migrations."""

from datetime import datetime

import pytest

from tests import awkward
from tests.support import (
    assert_matches_sql,
    bag,
    create_df,
    run_sql,
    make_staging_row,
    create_staging_df,
    get_reference_rows,
)
from tillroll.crosscheck import load_statement
from tillroll.plans import update as update_job
from tillroll.plans.marts import (
    CONTROL_COLUMNS,
    MART_KEYS,
    MART_VIEWS,
    find_stale_marts,
)
from tillroll.plans.queries import refresh_marts_after_merge
from tillroll.plans.warehouse import (
    SQL_NAMES,
    create_warehouse,
    open_warehouse,
    replace_staging,
)
from tillroll.schemas import FEED, STAGING_COLUMNS, STAR_TABLES
from tillroll.sources.store import Release
from tillroll.sources.tables import read_star_schema


def merge_with_sql(data_dir: str, output_dir) -> str:
    valid_tables = awkward.tables() | {
        "transaction_feed": get_reference_rows(data_dir, "fitting_feed")
    }
    valid_dir = awkward.write_tables(output_dir / "fitting", valid_tables)
    dimensions = get_reference_rows(valid_dir, "merged_dimensions")
    star = {
        f"stored_{name}": [row[1:3] for row in dimensions if row[0] == name]
        for name in ("products", "customers")
    }
    star["stored_invoices"] = get_reference_rows(valid_dir, "merged_invoices")
    star["stored_invoice_lines"] = valid_tables[
        "stored_invoice_lines"
    ] + get_reference_rows(valid_dir, "dated_new_lines")
    return awkward.write_tables(output_dir / "merged", star)


def get_mart_rows_by_key(data_dir: str, mart: str) -> dict[tuple, tuple]:
    columns, rows = run_sql(data_dir, load_statement(mart))
    return {
        tuple(row[columns.index(name)] for name in MART_KEYS[mart]): row for row in rows
    }


def test_mart_changes_match_diff_before_and_after_merge(spark, awkward_dir, tmp_path):
    data_dirs = (awkward_dir, merge_with_sql(awkward_dir, tmp_path))
    expected = []
    totals = [
        {
            mart: amount
            for mart, _, amount in get_reference_rows(data_dir, "mart_control_totals")
        }
        for data_dir in data_dirs
    ]
    for mart in MART_KEYS:
        old, new = (get_mart_rows_by_key(data_dir, mart) for data_dir in data_dirs)
        changed_count = sum(old[key] != new[key] for key in old.keys() & new.keys())
        counts = (
            len(new),
            len(new.keys() - old.keys()),
            len(old.keys() - new.keys()),
            changed_count,
        )
        expected.append((mart, *counts, totals[0][mart], totals[1][mart]))
    assert any(row[4] for row in expected)
    assert bag(refresh_marts_after_merge(spark, awkward_dir)) == bag(expected)


def test_rerun_refreshes_marts_left_stale_by_failed_update(
    spark, tmp_path, monkeypatch
):
    location = str(tmp_path)
    feed = create_df(spark, [(1, datetime(2024, 5, 2), *make_staging_row())], FEED)

    def get_stale_marts() -> list[str]:
        return find_stale_marts(Release(spark, location), Release(spark, location))

    def failing_publish(*args):
        raise OSError("made to fail")

    create_warehouse(spark, location)
    assert get_stale_marts() == []
    with monkeypatch.context() as patched, pytest.raises(OSError, match="made to fail"):
        patched.setattr(update_job, "publish_marts", failing_publish)
        update_job.update(feed, location, location)
    assert get_stale_marts() == list(CONTROL_COLUMNS)
    reader = spark.newSession()
    open_warehouse(reader, location)
    assert [reader.table(view).count() for view in MART_VIEWS] == [1, 1]

    assert {
        row[1:5] for row in update_job.update(feed, location, location).collect()
    } == {(1, 1, 0, 0)}
    assert get_stale_marts() == []
    assert {
        row[1:5] for row in update_job.update(feed, location, location).collect()
    } == {(1, 0, 0, 0)}


def test_open_warehouse_exposes_all_columns_without_writing(
    spark, awkward_dir, tmp_path
):
    create_warehouse(spark, str(tmp_path), read_star_schema(spark, awkward_dir))
    replace_staging(
        create_staging_df(spark, make_staging_row(), make_staging_row(invoice_no="C1")),
        str(tmp_path),
    )
    files_before = set(tmp_path.rglob("*"))
    reader = spark.newSession()
    open_warehouse(reader, str(tmp_path))

    assert all(
        file.startswith(tmp_path.as_uri())
        for name in SQL_NAMES
        for file in reader.table(name).inputFiles()
    )
    assert set(tmp_path.rglob("*")) == files_before
    assert reader.table("raw_transactions").columns == list(STAGING_COLUMNS)
    assert reader.sql("SELECT * FROM non_cancelled_orders").collect() == [
        make_staging_row()
    ]
    assert all(
        reader.table(name).columns == spec.schema.names
        for name, spec in STAR_TABLES.items()
    )
    for view in MART_VIEWS:
        assert_matches_sql(reader.table(view), awkward_dir, view)
    with pytest.raises(FileExistsError):
        create_warehouse(spark, str(tmp_path))
