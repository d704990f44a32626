"""Prediction by partial matching (Cleary and Witten, 1984) with a model pretrained on a corpus.

A byte is encoded in the longest context in which it was observed. Each longer context emits an escape,
weighted by its number of distinct bytes (Moffat's method C), and excludes those bytes from shorter
contexts. A byte unseen in every context falls back to a uniform distribution over non-excluded bytes.

An n-gram packs a byte and its context into one integer, with the byte lowest and older bytes higher.
A context trie node at depth d is then bits 8 to 8d+8 of an n-gram, and its parent drops the top byte.
The trie is sharded across tasks by its depth-2 subtrees; only the two levels above are shared.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from tillroll.llm.batches import find_sorted, flatten_bytes, lower_ascii, concat_ranges
from tillroll.llm.unit_costs import UnitModel, count_units

ORDER = 4

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text symbol.
START, END = b"\xff", b"\xfe"
_SYMBOLS = 256
_GRAMS_PER_TASK = 200_000


def train(docs: DataFrame, order: int = ORDER) -> UnitModel:
    """Train a PPM model on all texts, with A-Z lowercased and contexts of up to `order` bytes.

    The units are a text's bytes plus an end symbol, so the probabilities of all possible texts sum to 1.
    Counts are not pruned. Up to order 4, a subtree has at most 256**3 n-grams regardless of corpus size.
    """
    if not 2 <= order <= 6:
        raise ValueError("order must be from 2 to 6")
    extract_units = partial(_extract_ngrams, order=order)
    counts_df = count_units(docs, extract_units, "long")
    # Safe to collect to the driver: at most 65,536 rows.
    bigram_counts = (
        counts_df.groupBy(col("unit").bitwiseAND(0xFFFF)).agg(F.sum("count")).toArrow()
    )
    shared_levels = [
        _TrieLevel.of(*(column.to_numpy() for column in bigram_counts.columns), depth)
        for depth in (1, 0)
    ]
    num_shards = max(
        counts_df.count() // _GRAMS_PER_TASK,
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        ngrams = shard["unit"].to_numpy()
        counts = shard["count"].to_numpy()
        is_train = counts > 0
        queries = ngrams[counts == 0]
        local_levels = [
            _TrieLevel.of(ngrams[is_train], counts[is_train], depth)
            for depth in range(order, 1, -1)
        ]
        is_known = find_sorted(local_levels[0].grams, queries) >= 0
        return pa.table(
            {
                "unit": queries,
                "log10_chance": np.log10(
                    _compute_probabilities(local_levels + shared_levels, queries)
                ),
                "known": is_known,
            }
        )

    def score_units(units_df: DataFrame) -> DataFrame:
        subtree_key = shiftright("unit", 8).bitwiseAND(0xFFFF)
        combined_df = counts_df.unionByName(units_df.withColumn("count", lit(0)))
        shards = combined_df.withColumn(
            "shard", pmod(xxhash64(subtree_key), lit(num_shards))
        ).groupBy("shard")
        return shards.applyInArrow(
            score_shard, "unit long, log10_chance double, known boolean"
        )

    return UnitModel(extract_units, counts_df, score_units)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (START * 7, END, b"")
    )
    data, offsets = flatten_bytes(
        lower_ascii(pc.binary_join_element_wise(prefix, texts, suffix, separator))
    )
    lengths = np.diff(offsets) - 7
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    return (
        pa.array(_last_bytes(windows[concat_ranges(offsets[:-1], lengths)], order + 1)),
        lengths,
    )


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


@dataclass(frozen=True)
class _TrieLevel:
    """One level of the trie: sorted n-grams and their counts, sorted nodes, and each n-gram's node index."""

    depth: int
    grams: np.ndarray
    counts: np.ndarray
    nodes: np.ndarray
    node_of: np.ndarray

    @classmethod
    def of(cls, source_ngrams: np.ndarray, counts: np.ndarray, depth: int) -> Self:
        ngrams, inverse = np.unique(
            _last_bytes(source_ngrams, depth + 1), return_inverse=True
        )
        return cls(
            depth,
            ngrams,
            np.bincount(inverse, counts),
            *np.unique(ngrams >> 8, return_inverse=True),
        )

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's last byte followed its context at this depth."""
        return np.append(self.counts, 0)[
            find_sorted(self.grams, _last_bytes(ngrams, self.depth + 1))
        ]

    def node_sums(self, values: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Sum `values` over the bytes of each n-gram's context node, returning 0 for unseen contexts."""
        sums = np.append(np.bincount(self.node_of, values), 0)
        return sums[find_sorted(self.nodes, _last_bytes(ngrams >> 8, self.depth))]


def _compute_probabilities(levels: list[_TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Compute the probability of each n-gram's last byte, backing off from the deepest level to the root.

    A node's bytes are a superset of its child's, so the exclusion set is always just the previous node's bytes.
    """
    probs = np.ones(len(ngrams))
    is_encoded = np.zeros(len(ngrams), bool)
    num_excluded = excluded_weight = np.zeros(len(ngrams))
    for level, parent in zip(levels, [*levels[1:], None]):
        num_distinct = level.node_sums(np.ones(len(level.grams)), ngrams)
        escape_count = num_distinct - num_excluded
        weight = level.node_sums(level.counts, ngrams) - excluded_weight
        count = level.count(ngrams)
        is_active = ~is_encoded & (escape_count > 0)
        probs[is_active] *= (
            np.where(count > 0, count, escape_count)[is_active]
            / (weight + escape_count)[is_active]
        )
        is_encoded |= count > 0
        num_excluded = num_distinct
        if parent:
            excluded_weight = level.node_sums(parent.count(level.grams), ngrams)
    return np.where(is_encoded, probs, probs / (_SYMBOLS - num_excluded))
