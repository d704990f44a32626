"""Detect benchmark contamination in training documents using the corpus's positional index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from tillroll.llm.documents import DOC_KEY_COLUMNS, doc_rank
from tillroll.llm.positional_index import get_indexed_documents, search
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

WINDOW_WORDS = 13
HIT_PERCENT = 5


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with the benchmark's (item_id, text) rows.

    Returns doc_id, text_key, n_words, n_hit (words covered by any match of a benchmark n-gram), items
    (the matched item IDs, as sorted strings) and contaminated (true if n_hit is positive and at least
    `hit_percent` percent of n_words).

    A text that is null or has no words is never contaminated. Duplicate documents are each returned, and
    duplicate items count once. An item with a null ID contributes to n_hit but is omitted from items.
    """
    matches = search(index, benchmark, window, slop)
    spans = collect_set(struct("start", "end"))
    hit_positions = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )
    hits = matches.groupBy(doc_rank(), "text_key").agg(
        size(array_distinct(hit_positions)).cast("long").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    docs = lookup(
        get_indexed_documents(index).select("*", doc_rank()),
        materialize(hits),
        DOC_KEY_COLUMNS,
        "left",
    )
    n_hit = coalesce("n_hit", lit(0))
    return docs.select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("items", array()).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )
