"""Mine frequent itemsets of any size with the Count Distribution algorithm (Agrawal and Shafer, TKDE 1996).

FP-growth builds an item's conditional tree in a single task, which runs out of memory for very
popular items. This implementation counts only the pairs that actually co-occur, then generates larger
candidates by self-joining the previous level's frequent itemsets. Each counting pass broadcasts a bounded
chunk of candidates, tasks check it against bitmaps of one Arrow batch at a time, and only counts are shuffled.

When `min_count` is a fixed fraction of the baskets, the number of frequent itemsets doesn't grow with the data.
At 0.5% support, the number of frequent items is at most 200 times the mean basket size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    lit,
    pmod,
    xxhash64,
)

from tillroll.operators.cooccurrence import find_frequent_pairs
from tillroll.operators.frames import ensure_parallelism, union_all
from tillroll.operators.lookup import lookup
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize

# Approximate limit on candidates per broadcast. Larger candidate sets take multiple passes.
CANDIDATES_PER_PASS = 500_000
# Number of 64-bit bitmap words that a task intersects at a time.
_WORDS_PER_BATCH = 1 << 20


def frequent_itemsets(
    basket_items: DataFrame,
    min_count: int,
    candidates_per_pass: int = CANDIDATES_PER_PASS,
) -> DataFrame:
    """Return the itemsets found in at least `min_count` baskets, as sorted `items` and a `baskets` count.

    `basket_items` must contain distinct (basket, item) rows with string items. It is scanned multiple times.
    """
    item_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items = materialize(item_counts.filter(col("baskets") >= min_count))
    basket_items = lookup(basket_items, frequent_items, ["item"], "left_semi")
    item_lists = basket_items.groupBy("basket").agg(collect_list("item").alias("items"))
    pair_items = array("low", "high").alias("items")
    baskets, frequent_pairs = run_concurrently(
        basket_items.sparkSession,
        lambda: ensure_parallelism(
            materialize(item_lists.select("items").filter(F.size("items") > 2))
        ),
        lambda: materialize(
            find_frequent_pairs(basket_items, min_count).select(pair_items, "baskets")
        ),
    )

    levels = [
        frequent_items.select(array("item").alias("items"), "baskets"),
        frequent_pairs,
    ]
    while True:
        candidates = materialize(_generate_candidates(levels[-1], size=len(levels)))
        num_passes = math.ceil(candidates.count() / candidates_per_pass)
        if not num_passes:
            return union_all(levels)
        chunks = (
            candidates.filter(pmod(xxhash64("items"), lit(num_passes)) == i)
            for i in range(num_passes)
        )
        levels.append(
            union_all(
                _filter_frequent_candidates(chunk, baskets, min_count)
                for chunk in chunks
            )
        )


def _generate_candidates(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidates of length `size + 1` whose subsets of length `size` are all in `itemsets`.

    Joins itemsets that differ only in their last item, then prunes the result by checking the
    remaining subsets, each of which omits one prefix item (Apriori join and prune).
    """
    split = itemsets.select(F.slice("items", 1, size - 1), element_at("items", size))
    joined = (
        split.toDF("prefix", "low")
        .join(split.toDF("prefix", "high"), "prefix")
        .filter("low < high")
    )
    subsets = joined.select(
        concat("prefix", array("low", "high")).alias("candidate"),
        explode("prefix").alias("lacking"),
    ).select("candidate", array_remove("candidate", col("lacking")).alias("items"))
    subset_counts = (
        subsets.join(itemsets, "items", "left_semi").groupBy("candidate").count()
    )
    return subset_counts.filter(col("count") == size - 1).select(
        col("candidate").alias("items")
    )


def _filter_frequent_candidates(
    candidates: DataFrame, baskets: DataFrame, min_count: int
) -> DataFrame:
    """Count support in one pass over `baskets` and return the candidates that reach `min_count`.

    Candidates must all have the same length and be few enough to broadcast.
    """
    candidates_bc = baskets.sparkSession.sparkContext.broadcast(
        candidates.toArrow()["items"].combine_chunks()
    )

    def build_bitmaps(batch: pa.RecordBatch, items: pa.Array) -> np.ndarray:
        """Build a bitmap per item, with one bit per basket. Items not in `items` map to an extra last row."""
        basket_idx = pc.list_parent_indices(batch["items"]).to_numpy().astype(np.uint64)
        item_idx = (
            pc.index_in(batch["items"].flatten(), items)
            .fill_null(len(items))
            .to_numpy()
        )
        bitmaps = np.zeros((len(items) + 1, batch.num_rows // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmaps, (item_idx, basket_idx // 64), np.uint64(1) << basket_idx % 64
        )
        return bitmaps

    def count_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        itemsets = candidates_bc.value
        encoded_items = itemsets.flatten().dictionary_encode()
        item_indices = encoded_items.indices.to_numpy().reshape(
            len(itemsets), -1 if len(itemsets) else 0
        )
        support = np.zeros(len(itemsets), np.int64)
        for batch in batches:
            bitmaps = build_bitmaps(batch, encoded_items.dictionary)
            step = max(
                1, _WORDS_PER_BATCH // bitmaps.shape[1] // max(1, item_indices.shape[1])
            )
            for start in range(0, len(itemsets), step):
                intersections = np.bitwise_and.reduce(
                    bitmaps[item_indices[start : start + step]], axis=1
                )
                support[start : start + step] += np.bitwise_count(intersections).sum(
                    axis=1, dtype=np.int64
                )
        yield pa.record_batch({"items": itemsets, "baskets": support}).filter(
            support > 0
        )

    partial_counts = baskets.mapInArrow(
        count_support, "items array<string>, baskets long"
    )
    total_counts = partial_counts.groupBy("items").agg(
        F.sum("baskets").alias("baskets")
    )
    frequent_itemsets = materialize(total_counts.filter(col("baskets") >= min_count))
    candidates_bc.unpersist()
    return frequent_itemsets
