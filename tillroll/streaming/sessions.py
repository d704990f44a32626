"""Order sessionization in which arbitrarily late records can extend or merge sessions.

Spark's session window either needs a watermark to emit or rewrites every session in every batch.
Instead, records are aggregated into slots: fixed time buckets as long as the session gap. A customer's
records in one slot always share a session, so sessions are built by merging slots. Elapsed time bounds
the number of slots per customer, and a batch recomputes only the sessions in or adjacent to its slots.
Slots and sessions are partitioned by week, so a record that is months late only requires reading its week.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_overlap,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    floor,
    hour,
    lit,
    minute,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.parsing import parse_columns
from tillroll.functions.periods import day_index, week_index
from tillroll.functions.rules import all_not_null, is_non_cancelled
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Draft
from tillroll.streaming.sink import (
    cached,
    deduplicate_records,
    start_table_sink,
    weeks_between,
)

SESSION_TABLE = "order_sessions"
# Partition columns of the session table: the weeks in which a session starts and ends.
WEEK_COLUMNS = ("first_week", "last_week")

# A record more than this many minutes after the customer's previous one starts a new session.
GAP_MINUTES = 30
_GAP = timedelta(minutes=GAP_MINUTES)

_ACTIVITY_TABLE = "slot_activity"
_SLOT_KEY = ["customer_id", "slot"]
_SESSION_COLUMNS = ["customer_id", "session_start", "session_end"]


def _slot_index(timestamp_column: str) -> Column:
    minutes = (
        day_index(timestamp_column).cast("long") * 24 + hour(timestamp_column)
    ) * 60 + minute(timestamp_column)
    return floor(minutes / GAP_MINUTES)


def _explode_slots(spans: DataFrame, margin: int = 0) -> DataFrame:
    """Explode each span into one row per slot it covers, plus `margin` slots on either side."""
    slots = sequence(
        _slot_index("session_start") - margin, _slot_index("session_end") + margin
    )
    return spans.withColumn("slot", explode(slots))


def _merge_spans_per_week(spans: DataFrame) -> DataFrame:
    """Merge spans separated by at most the session gap, within each customer and `week`."""
    start = col("session_start")
    merged_start = col("opening")
    window = Window.partitionBy("customer_id", "week").orderBy(start)
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening", when(start <= max_previous_end + _GAP, None).otherwise(start)
        )
        .withColumn("opening", F.max(merged_start).over(window))
        .groupBy("customer_id", "week", merged_start)
        .agg(
            F.max("session_end").alias("session_end"),
            flatten(collect_list("stored_starts")).alias("stored_starts"),
        )
        .withColumnRenamed("opening", "session_start")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans separated by at most the session gap. `absorbed` lists the superseded stored starts.

    Merging per week first avoids skew from large customers. A second pass merges only sessions at week boundaries.
    """
    start = col("session_start")
    end = col("session_end")
    weekly_spans = spans.select(
        *_SESSION_COLUMNS,
        when(col("stored"), array(start)).alias("stored_starts"),
        explode(sequence(week_index(start), week_index(end))).alias("week"),
    )
    is_within_one_week = week_index(start - _GAP) == week_index(end + _GAP)
    sessions = _merge_spans_per_week(
        _merge_spans_per_week(weekly_spans).withColumn(
            "week", when(is_within_one_week, col("week"))
        )
    )
    return sessions.select(
        *_SESSION_COLUMNS, array_except("stored_starts", array(start)).alias("absorbed")
    )


def _read_neighbouring_sessions(draft: Draft, slots: DataFrame) -> DataFrame:
    """Return the stored sessions in or adjacent to `slots`, reading only the relevant week partitions."""
    weeks = weeks_between(slots, col("session_start") - _GAP, col("session_end") + _GAP)
    candidates = draft.read(SESSION_TABLE).filter(
        arrays_overlap(sequence(*WEEK_COLUMNS), weeks)
    )
    return (
        _explode_slots(candidates, margin=1)
        .join(slots, _SLOT_KEY, "left_semi")
        .select(*_SESSION_COLUMNS)
        .distinct()
    )


def _add_session_counts(draft: Draft, sessions: DataFrame) -> DataFrame:
    """Add record and distinct invoice counts to sessions, reading only the activity for their weeks."""
    slots = materialize(_explode_slots(sessions.select(*_SESSION_COLUMNS)))
    weeks = weeks_between(sessions, col("session_start"), col("session_end"))
    activity = draft.read(_ACTIVITY_TABLE).filter(array_contains(weeks, col("week")))
    return (
        lookup(activity, slots, _SLOT_KEY)
        .groupBy(*_SESSION_COLUMNS)
        .agg(
            F.sum("records").alias("record_count"),
            count_distinct("invoice_no").alias("invoice_count"),
        )
    )


def _apply_record_batch(draft: Draft, records: DataFrame) -> None:
    """Append the batch's activity per slot and invoice, then recompute the affected sessions."""
    activity = records.groupBy(*_SLOT_KEY, "invoice_no", "week").agg(
        count("*").alias("records"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )
    slots = materialize(
        draft.append(_ACTIVITY_TABLE, activity, ["week"])
        .groupBy(*_SLOT_KEY)
        .agg(
            F.min("first_date").alias("session_start"),
            F.max("last_date").alias("session_end"),
        )
    )
    spans = slots.select(*_SESSION_COLUMNS, lit(False).alias("stored"))
    if SESSION_TABLE in draft:
        spans = spans.unionByName(
            _read_neighbouring_sessions(draft, slots).withColumn("stored", lit(True))
        )
    merged_sessions = _merge_spans(spans)
    with cached(merged_sessions):
        superseded_keys = merged_sessions.select(
            "customer_id", explode("absorbed").alias("session_start")
        )
        changes = _add_session_counts(draft, merged_sessions).unionByName(
            superseded_keys, allowMissingColumns=True
        )
        partition_exprs = dict(
            zip(
                WEEK_COLUMNS,
                (week_index(col("session_start")), week_index(col("session_end"))),
            )
        )
        flagged_changes = changes.withColumns(
            {**partition_exprs, "gone": ~all_not_null("session_end")}
        )
        draft.upsert(
            SESSION_TABLE,
            flagged_changes,
            ["customer_id", "session_start"],
            "gone",
            WEEK_COLUMNS,
        )


def track_sessions(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's sessions, so that an order split across invoices counts as one session."""
    records = parse_columns(feed, "invoice_date").filter(
        is_non_cancelled() & all_not_null("customer_id", "invoice_date")
    )
    slotted_records = deduplicate_records(records).select(
        "customer_id",
        "invoice_no",
        "invoice_date",
        _slot_index("invoice_date").alias("slot"),
        week_index(col("invoice_date")).alias("week"),
    )
    return start_table_sink(slotted_records, location, _apply_record_batch, every)
