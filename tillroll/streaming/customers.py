"""Streaming updates to the customer analytics tables: RFM measures and cohort retention."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.analysis.cohorts import (
    get_active_months,
    count_retention_cells,
    compute_retention_rates,
)
from tillroll.analysis.sales import compute_invoice_totals
from tillroll.functions.money import round_money
from tillroll.functions.parsing import parse_columns
from tillroll.functions.rules import all_not_null
from tillroll.schemas import MONEY, STAR_TABLES, Star
from tillroll.session import run_concurrently
from tillroll.sources.files import SharedPath
from tillroll.sources.store import Draft
from tillroll.star.normalise import fact_amount
from tillroll.streaming.sink import (
    cached,
    deduplicate_records,
    start_table_sink,
    make_upsert_handler,
)
from tillroll.streaming.sources import read_deliveries

MEASURES_TABLE = "rfm_measures"
RETENTION_TABLE = "cohort_retention"

_ACTIVE_MONTHS_TABLE = "active_months"
_RETENTION_CELLS_TABLE = "retention_cells"

# Directory next to the measures table from which the stream reads historical invoices.
_HISTORY = "history"
_PURCHASES_SCHEMA = StructType(STAR_TABLES["invoices"].schema.fields.copy()).add(
    "revenue", MONEY
)

# To limit skew, each invoice's records are salted across this many keys before the final deduplication.
_NUM_SALT_BUCKETS = 256


def seed_measures(star: Star, location: str) -> None:
    """Atomically seed the stream with the stored invoices. Subsequent calls are no-ops."""
    root = SharedPath(star.invoices.sparkSession, location)
    if (root / _HISTORY / "invoices").exists():
        return
    temp_dir = root / f"_{_HISTORY}-{uuid.uuid4().hex}"
    purchases_df = compute_invoice_totals(star).withColumn(
        "revenue", round_money(col("revenue"))
    )
    purchases_df.select(*_PURCHASES_SCHEMA.names).write.parquet(str(temp_dir))
    (root / _HISTORY).make_folder()
    temp_dir.move_to(root / _HISTORY / "invoices")


def track_measures(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's last purchase date, invoice count and total spend.

    An invoice is counted when first seen for a customer. State is keyed by invoice, so a customer's
    invoices are never collected into one entry, and each micro-batch touches only its own keys.
    """
    history_dir = SharedPath(feed.sparkSession, location) / _HISTORY
    history_dir.make_folder()
    history_df = read_deliveries(feed.sparkSession, str(history_dir), _PURCHASES_SCHEMA)
    records_df = (
        parse_columns(feed)
        .withColumn("revenue", round_money(fact_amount()))
        .filter(all_not_null("invoice_date", "revenue"))
        .select("record_id", *_PURCHASES_SCHEMA.names)
    )
    invoice_key = ["customer_id", "invoice_no"]
    new_invoices_df = (
        records_df.select(
            *invoice_key,
            pmod(F.hash("record_id"), lit(_NUM_SALT_BUCKETS)).alias("salt"),
        )
        .dropDuplicates()
        .drop("salt")
        .unionByName(history_df.select(*invoice_key))
        .dropDuplicates()
    )
    purchases_df = (
        deduplicate_records(records_df)
        .drop("record_id")
        .unionByName(history_df)
        .drop("invoice_no")
    )
    measures_df = (
        purchases_df.unionByName(new_invoices_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_purchase_date"),
            count("invoice_no").alias("invoice_count"),
            F.sum("revenue").alias("amount_spent"),
        )
    )
    return start_table_sink(
        measures_df,
        location,
        make_upsert_handler(MEASURES_TABLE, "customer_id"),
        every,
        "update",
    )


def _find_changed_customers(draft: Draft, invoices: DataFrame) -> DataFrame:
    """Return customers who gain an active month, with their previous (`before`) and updated months."""
    incoming_df = get_active_months(invoices)
    if _ACTIVE_MONTHS_TABLE not in draft:
        return incoming_df.withColumn("before", lit(None).cast("array<int>"))
    stored_df = draft.read(_ACTIVE_MONTHS_TABLE).join(
        invoices.select("customer_id").distinct(), "customer_id"
    )
    return (
        incoming_df.join(
            stored_df.withColumnRenamed("months", "before"), "customer_id", "left"
        )
        .withColumn("months", coalesce(array_union("before", "months"), "months"))
        .filter(~col("months").eqNullSafe(col("before")))
    )


def _apply_invoice_batch(draft: Draft, invoices: DataFrame) -> None:
    """Retract each changed customer from their previous retention cells and add them to the new ones."""
    changed_df = _find_changed_customers(draft, invoices)
    with cached(changed_df):
        versions_df = changed_df.select(
            posexplode(array("before", "months")).alias("now", "months")
        )
        deltas_df = count_retention_cells(
            versions_df, weight=when(col("now") == 1, 1).otherwise(-1)
        )
        cells_df = (
            (
                deltas_df.unionByName(draft.read(_RETENTION_CELLS_TABLE))
                if _RETENTION_CELLS_TABLE in draft
                else deltas_df
            )
            .groupBy("cohort", "month_number")
            .agg(F.sum("returning_customers").alias("returning_customers"))
            .filter(col("returning_customers") > 0)
        )
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(
                _ACTIVE_MONTHS_TABLE, changed_df.drop("before"), ["customer_id"]
            ),
            lambda: draft.replace(
                RETENTION_TABLE,
                compute_retention_rates(
                    draft.replace(_RETENTION_CELLS_TABLE, cells_df)
                ),
            ),
        )


def track_retention(
    invoices: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the cohort retention table. A late-arriving invoice can change its customer's cohort."""
    activity_df = invoices.select("customer_id", "invoice_date")
    return start_table_sink(activity_df, location, _apply_invoice_batch, every)
