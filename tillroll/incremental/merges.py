"""Merge a feed into the star schema. Each merge is idempotent and writes only changed rows."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillroll.functions.parsing import parse_columns
from tillroll.functions.rules import (
    all_not_null,
    is_fact_line,
    is_non_cancelled,
    is_loadable,
)
from tillroll.operators.frames import union_all
from tillroll.operators.lookup import lookup
from tillroll.operators.mode import mode_per_key
from tillroll.operators.ranking import with_row_number
from tillroll.schemas import STAR_TABLES
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Draft, Release, publishing
from tillroll.star.normalise import (
    invoice_header_aggregates,
    invoice_line_columns,
    get_quarantined_rows,
)
from tillroll.star.writers import CUSTOMERS_WITHOUT_COUNTRY, UNDATED_INVOICES

# Maps each feed record to its fact line, which prevents a record from being appended twice.
APPENDED_RECORDS = "appended_records"

# The rows that the latest merge inserted or updated in each table that has a natural key.
CHANGE_TABLES = {
    name: f"{name}_changes" for name in ("products", "customers", "invoices")
}

# Sales whose invoice has no date yet, and records with a key that is too long for the star schema.
PENDING_LINES = "waiting_lines"
QUARANTINED_RECORDS = "quarantined_records"

MERGE_AUXILIARY_TABLES = (
    APPENDED_RECORDS,
    PENDING_LINES,
    QUARANTINED_RECORDS,
    *CHANGE_TABLES.values(),
)

# Release metadata key for the high-water mark: the fact table's latest folder and the max line_id up to it.
_LAST_LINE = "last_line"


def _join_stored_rows(draft: Draft, table_name: str, incoming: DataFrame) -> DataFrame:
    """Attach the matching stored row, if any, to each incoming row as the struct `stored`.

    A plain left join would shuffle the whole stored table. Filtering it with a semi join first avoids
    that, as long as the materialized batch is small enough for Spark to broadcast.
    """
    key = STAR_TABLES[table_name].key
    incoming = materialize(incoming)
    matched = draft.read(table_name).join(incoming, key, "left_semi")
    return incoming.join(matched.select(key, struct("*").alias("stored")), key, "left")


def _merge_action(table_name: str) -> Column:
    """Classify a merged row as inserted or updated relative to `stored`, or null if unchanged."""
    merged = struct(*STAR_TABLES[table_name].schema.names)
    stored = col("stored")
    return (
        when(stored.isNull(), "inserted")
        .when(merged != stored, "updated")
        .alias("action")
    )


def _apply_changes(draft: Draft, table_name: str) -> None:
    draft.upsert(
        table_name,
        draft.read(CHANGE_TABLES[table_name]).drop("action"),
        [STAR_TABLES[table_name].key],
    )


def read_with_merge_actions(release: Release, table_name: str) -> DataFrame:
    """Read a table with the action that the latest merge applied to each row."""
    key = STAR_TABLES[table_name].key
    actions = release.read(CHANGE_TABLES[table_name]).select(key, "action")
    return (
        release.read(table_name)
        .join(actions, key, "left")
        .fillna("unchanged", ["action"])
    )


def _merge_dimension(draft: Draft, name: str, feed: DataFrame) -> None:
    """Upsert each key's most frequent non-null value in the feed. Nulls never overwrite stored values."""
    key, attribute = STAR_TABLES[name].schema.names
    records = (
        feed.filter(is_non_cancelled()).select("record_id", key, attribute).distinct()
    )
    incoming = mode_per_key(records, key, attribute, null_can_win=False)
    merged = _join_stored_rows(draft, name, incoming).withColumn(
        attribute, coalesce(attribute, f"stored.{attribute}")
    )
    draft.replace(
        CHANGE_TABLES[name],
        merged.select(key, attribute, _merge_action(name)).filter(
            all_not_null("action")
        ),
    )
    _apply_changes(draft, name)


def merge_products(draft: Draft, feed: DataFrame) -> None:
    """Insert new stock codes and update existing descriptions."""
    _merge_dimension(draft, "products", feed)


def merge_customers(draft: Draft, feed: DataFrame) -> None:
    """Insert new customers, update countries, and record the customers whose country is still missing."""
    _merge_dimension(draft, "customers", feed)
    missing_country = (
        draft.read("customers").filter(~all_not_null("country")).select("customer_id")
    )
    draft.replace(CUSTOMERS_WITHOUT_COUNTRY, missing_country)


def merge_invoices(draft: Draft, feed: DataFrame) -> None:
    """Insert new invoices and update stored headers.

    An invoice without a parseable date is staged in the undated invoices table and retried in the next
    merge, so the result doesn't depend on how the feed is split into batches.
    """
    columns = STAR_TABLES["invoices"].schema.names
    rows = (
        parse_columns(feed, "invoice_date")
        .filter(is_non_cancelled() & all_not_null("customer_id"))
        .select(*columns)
    )
    if UNDATED_INVOICES in draft:
        rows = rows.unionByName(draft.read(UNDATED_INVOICES), allowMissingColumns=True)
    incoming = rows.groupBy("invoice_no").agg(*invoice_header_aggregates())
    merged = _join_stored_rows(draft, "invoices", incoming).withColumns(
        {
            "invoice_date": least("invoice_date", "stored.invoice_date"),
            "customer_id": greatest("customer_id", "stored.customer_id"),
        }
    )
    destinations = {
        UNDATED_INVOICES: (
            ~all_not_null("invoice_date"),
            ["invoice_no", "customer_id"],
        ),
        CHANGE_TABLES["invoices"]: (all_not_null("invoice_date"), [*columns, "action"]),
    }
    draft.drop(*destinations)
    draft.append_split(
        merged.select(*columns, _merge_action("invoices")).filter(
            all_not_null("action")
        ),
        destinations,
    )
    _apply_changes(draft, "invoices")


def _find_new_sales(draft: Draft, feed: DataFrame) -> DataFrame:
    """Return the feed's sales that aren't in the fact table yet, with their record_id."""
    fact_rows = parse_columns(feed, "quantity", "unit_price").filter(is_fact_line())
    sales = fact_rows.select("record_id", *invoice_line_columns()).distinct()
    if APPENDED_RECORDS not in draft:
        return sales
    # Record IDs increase over time, so this lower bound skips the files of all older batches.
    is_recent = col("record_id") >= feed.agg(F.min("record_id")).scalar()
    return sales.join(
        draft.read(APPENDED_RECORDS).filter(is_recent), "record_id", "left_anti"
    )


def _get_last_line_id(draft: Draft) -> int:
    """Return the max line_id from release metadata, or recompute it if the metadata is missing or stale."""
    folder, line_id = draft.notes.get(_LAST_LINE, (None, None))
    if folder == draft.folders("invoice_lines")[-1]:
        return line_id
    return (
        draft.read("invoice_lines").agg(coalesce(F.max("line_id"), lit(0))).first()[0]
    )


def _append_with_line_ids(draft: Draft, sales: DataFrame) -> DataFrame:
    last_id = _get_last_line_id(draft)
    appended = with_row_number(sales, "number", ["record_id"]).select(
        (col("number") + last_id).alias("line_id"),
        "record_id",
        *STAR_TABLES["invoice_lines"].schema.names[1:],
    )
    lines, _ = run_concurrently(
        draft.spark,
        lambda: draft.append("invoice_lines", appended.drop("record_id")),
        lambda: draft.append(APPENDED_RECORDS, appended.select("record_id", "line_id")),
    )
    draft.notes[_LAST_LINE] = (
        draft.folders("invoice_lines")[-1],
        last_id + lines.count(),
    )
    return appended


def append_lines(draft: Draft, feed: DataFrame) -> DataFrame:
    """Append the feed's sales that aren't in the fact table yet, and return them with their record_id.

    line_id continues from the stored maximum, without gaps, in record_id order.
    """
    return _append_with_line_ids(draft, _find_new_sales(draft, feed))


def _merge_invoices_and_lines(draft: Draft, feed: DataFrame) -> DataFrame:
    """Merge invoices and append their sales. Sales stay pending until their invoice has a date."""
    merge_invoices(draft, feed)
    sales = _find_new_sales(draft, feed)
    if PENDING_LINES in draft:
        sales = sales.unionByName(draft.read(PENDING_LINES)).distinct()
    sales, undated = materialize(sales), draft.read(UNDATED_INVOICES).select(
        "invoice_no"
    )
    appended, _ = run_concurrently(
        draft.spark,
        lambda: _append_with_line_ids(
            draft, lookup(sales, undated, ["invoice_no"], "left_anti")
        ),
        lambda: draft.replace(
            PENDING_LINES, lookup(sales, undated, ["invoice_no"], "left_semi")
        ),
    )
    return appended


def _quarantine_records(draft: Draft, feed: DataFrame) -> None:
    quarantined = get_quarantined_rows(
        feed.filter(is_non_cancelled() & ~is_loadable()).distinct()
    )
    draft.upsert(QUARANTINED_RECORDS, quarantined, ["record_id"])


def merge_deliveries(feed: DataFrame, star_location: str) -> DataFrame:
    """Merge a feed into all four tables of a published star schema, and publish them in one release.

    Preserves referential integrity. Records with an oversized key are quarantined, as in the migration,
    and sales stay pending until their invoice has a date. Every other sale is merged along with its
    product, invoice and customer.

    Returns the inserted and updated row counts for each table.
    """
    loadable = feed.filter(is_loadable())
    with publishing(feed.sparkSession, star_location) as draft:
        merges = (merge_products, merge_customers, _merge_invoices_and_lines)
        steps = [
            partial(_quarantine_records, draft, feed),
            *(partial(merge, draft, loadable) for merge in merges),
        ]
        *_, appended = run_concurrently(draft.spark, *steps)
    changes = {name: draft.read(table) for name, table in CHANGE_TABLES.items()}
    changes["invoice_lines"] = appended.withColumn("action", lit("inserted"))
    return union_all(
        df.select(
            lit(name).alias("table_name"),
            count_if(col("action") == "inserted").alias("inserted_rows"),
            count_if(col("action") == "updated").alias("updated_rows"),
        )
        for name, df in changes.items()
    )
