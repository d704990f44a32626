"""The document schema and helpers shared by all operators.

A document is a row with an integer `doc_id` and a string `text`. Both are nullable, and neither has
to be unique. Operators select the columns they need by name, so extra columns never collide with
theirs. Results include `doc_id` and `text_key`, which together form the join key to the input rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tillroll.operators.frames import ensure_parallelism
from tillroll.operators.lookup import lookup
from tillroll.session import configured
from tillroll.sources.scratch import materialize

NULL_ID_RANK = 2**63 - 1
DOC_KEY_COLUMNS = ["doc_rank", "text_key"]

# Keep Arrow batches small: each is copied several times in JVM and Python buffers, and neither releases the memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6000000"
# Without this setting, shuffle files stay on disk until garbage collection triggers their cleanup.
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def doc_rank() -> Column:
    """Return `doc_id` as a non-null sort and join key, with null IDs sorted last."""
    return coalesce(doc_id(), lit(NULL_ID_RANK)).alias("doc_rank")


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary").alias("text")


def text_key() -> Column:
    """Return a hash of the text that distinguishes rows with the same ID."""
    return xxhash64(to_utf8_bytes()).alias("text_key")


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Return each document's DOC_KEY_COLUMNS, with its original columns nested in the `row` struct."""
    return docs.select(doc_rank(), text_key(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Anti-join `docs` with an operator's `results`, returning the unmatched documents unchanged."""
    excluded_keys = settle(results.select(doc_rank(), "text_key").distinct())
    return lookup(
        wrap_in_struct(docs), excluded_keys, DOC_KEY_COLUMNS, "left_anti"
    ).select("row.*")


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a full-corpus step with settings that limit memory and disk usage."""
    spark = rows.sparkSession
    with configured(
        spark,
        {
            BATCH_SETTING: spark.conf.get(BATCH_SETTING, _BATCH_BYTES),
            _CLEANUP_SETTING: "true",
        },
    ):
        return materialize(rows)


def repartition_for_arrow(docs: DataFrame) -> DataFrame:
    """Distribute the documents across all cores and limit Arrow batches to a few megabytes.

    Results are evaluated lazily, after the operator returns, so the batch size stays set on the session.
    An already configured batch size is preserved.
    """
    conf = docs.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, _BATCH_BYTES))
    return ensure_parallelism(docs)
