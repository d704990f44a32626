"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Pairs are never exploded into rows. Each item in a basket gets a stripe, the list of the basket's later
items (Lin and Dyer, Data-Intensive Text Processing with MapReduce, 2010). The stripes are sorted by
item, so that an item's pairs are counted together and infrequent ones are pruned immediately.

Three optimisations keep the cost from growing quadratically with the largest basket:

* The caller passes only items that are individually frequent.
* An item that is in fewer than `min_count` wide baskets gets no stripes from them. Any frequent pair
  with that item also occurs in a non-wide basket, so it is found there and its count is completed
  by lookups. This is the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).
* The remaining items of a wide basket are split into bounded-size blocks, distributed across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    nvl2,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillroll.operators.frames import get_shuffle_partitions
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

# Baskets with more items than this are considered wide and are split into blocks of about this size.
BLOCK_ITEMS = 1024


def find_frequent_pairs(
    basket_items: DataFrame, min_count: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return item pairs (low, high) that share at least `min_count` baskets, with the count in `baskets`.

    `basket_items` must contain distinct (basket, item) rows and is read several times.
    """
    sizes = basket_items.groupBy("basket").count()
    wide_baskets = materialize(
        sizes.filter(col("count") > block_items).select("basket")
    )
    if wide_baskets.isEmpty():
        return _count_pairs(_build_stripes(basket_items), min_count)
    return _count_pairs_with_wide_baskets(
        basket_items, wide_baskets, min_count, block_items
    )


def _collect_item_lists(basket_items: DataFrame, *group_cols: str) -> DataFrame:
    # An explicit partition count stops Spark from coalescing partitions that are about to be exploded.
    repartitioned = basket_items.repartition(
        get_shuffle_partitions(basket_items.sparkSession), *group_cols
    )
    return repartitioned.groupBy(*group_cols).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _build_stripes(basket_items: DataFrame) -> DataFrame:
    """Return each item with the greater items in its basket as `partners`. Assumes bounded basket sizes."""
    exploded = _collect_item_lists(basket_items, "basket").select(
        "*", posexplode("items").alias("position", "item")
    )
    partners = F.slice("items", col("position") + 2, size("items"))
    return exploded.select("basket", "item", partners.alias("partners"))


def _build_stripes_by_block(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Build one stripe per item and block. Like `_build_stripes`, but for baskets of any size."""
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_items).alias("blocks")
    )
    assignments = lookup(basket_items, materialize(block_counts), ["basket"])
    assignments = assignments.withColumn("block", pmod(xxhash64("item"), "blocks"))
    item_lists = materialize(
        _collect_item_lists(assignments, "basket", "blocks", "block")
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    return (
        item_lists.select(
            "basket", block_ids.alias("block"), col("items").alias("partners")
        )
        .join(item_lists, ["basket", "block"])
        .repartition(get_shuffle_partitions(basket_items.sparkSession))
        .select("basket", explode("items").alias("item"), "partners")
        .withColumn(
            "partners", F.filter("partners", lambda partner: partner > col("item"))
        )
    )


def _count_pairs(stripes: DataFrame, min_count: int) -> DataFrame:
    """Return the pairs that occur in at least `min_count` stripes, with their counts.

    Sorting by basket as well spreads a hot item across tasks. Only the first and last item of an Arrow
    batch can span other batches, so only their partial counts are kept when below `min_count`.
    """

    def count_batch_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch["item"].dictionary_encode()
            partners = batch["partners"].flatten().dictionary_encode()
            stride = max(len(partners.dictionary), 1)
            item_indices = items.indices.take(
                pc.list_parent_indices(batch["partners"])
            ).to_numpy()
            pair_codes = (
                item_indices.astype(np.int64) * stride + partners.indices.to_numpy()
            )
            pairs, counts = np.unique(pair_codes, return_counts=True)
            low, high = np.divmod(pairs, stride)
            keep_mask = (
                (counts >= min_count) | (low == 0) | (low == len(items.dictionary) - 1)
            )
            yield pa.record_batch(
                {
                    "low": items.dictionary.take(low[keep_mask]),
                    "high": partners.dictionary.take(high[keep_mask]),
                    "baskets": counts[keep_mask],
                }
            )

    item_type = stripes.schema["item"].dataType.simpleString()
    return (
        stripes.orderBy("item", "basket")
        .select("item", "partners")
        .mapInArrow(
            count_batch_pairs, f"low {item_type}, high {item_type}, baskets long"
        )
        .groupBy("low", "high")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )


def _count_pairs_with_wide_baskets(
    basket_items: DataFrame, wide_baskets: DataFrame, min_count: int, block_items: int
) -> DataFrame:
    wide_basket_items = materialize(
        lookup(basket_items, wide_baskets, ["basket"], "left_semi")
    )
    frequent_items = materialize(
        wide_basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    # The collected lists are bounded: each has fewer than `min_count` baskets.
    skipped_items = materialize(
        wide_basket_items.join(frequent_items, "item", "left_anti")
        .groupBy("item")
        .agg(collect_list("basket").alias("wide"))
    )
    stripes = _build_stripes(
        lookup(basket_items, wide_baskets, ["basket"], "left_anti")
    )
    if not frequent_items.isEmpty():
        wide_stripes = _build_stripes_by_block(
            wide_basket_items.join(frequent_items, "item", "left_semi"), block_items
        )
        stripes = stripes.unionByName(wide_stripes)

    max_skipped_baskets = skipped_items.agg(F.max(size("wide"))).first()[0] or 0
    candidates = materialize(_count_pairs(stripes, min_count - max_skipped_baskets))
    matches = _build_wide_basket_lookups(candidates, skipped_items).join(
        wide_basket_items, ["basket", "item"], "left_semi"
    )
    return (
        candidates.unionByName(matches.select("low", "high", lit(1).alias("baskets")))
        .groupBy("low", "high")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )


def _build_wide_basket_lookups(pairs: DataFrame, skipped_items: DataFrame) -> DataFrame:
    """Return, per pair, each wide `basket` in which one item was skipped and the other `item` to look up."""
    return (
        pairs.join(skipped_items.toDF("low", "of_low"), "low", "left")
        .join(skipped_items.toDF("high", "of_high"), "high", "left")
        .select(
            "low",
            "high",
            explode(coalesce("of_low", "of_high")).alias("basket"),
            nvl2("of_low", "high", "low").alias("item"),
        )
    )
