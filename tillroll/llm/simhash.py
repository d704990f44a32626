"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and vantage-point trees.

Fingerprints are deduplicated, then sharded by the top levels of a vantage-point tree built from a bounded
sample. Each fingerprint is assigned to one shard and routed as a query to the other shards that its search
radius overlaps, where a per-shard tree runs an exact range search. The sample affects only shard balance:
no matching pair is ever missed.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    lpad,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from tillroll.llm.batches import rebatch_by_text_size
from tillroll.llm.documents import (
    DOC_KEY_COLUMNS,
    wrap_in_struct,
    doc_id,
    doc_rank,
    settle,
    text_key,
    to_utf8_bytes,
)
from tillroll.llm.vantage_tree import VantageTree
from tillroll.operators.components import connected_components
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLE_SEED = 42
SHARD_SIZE = 250_000

_MIN_SHARD_SIZE = 1000
_SAMPLE_PER_SHARD = 32
_MAX_SAMPLE = 1 << 21
_LEAF_SIZE = 128
_VOTE_BATCH_SIZE = 1 << 16


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's doc_id, text_key and fingerprint (its 64-bit SimHash as a long).

    Shingles are ASCII-lowercased word n-grams; a shorter text forms a single shingle. A bit is set if it
    is set in more than half of the shingles' XXH64 hashes. Null or blank texts get fingerprint 0.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            fingerprints = [
                _compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(doc_id(), text_key(), to_utf8_bytes())
    return texts.mapInArrow(
        hash_batches, "doc_id long, text_key long, fingerprint long"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_similar_pairs(
    points: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return each pair (a, b) of fingerprints within Hamming distance `max_distance` exactly once.

    `points` must be materialized and have distinct, non-null values in its `fingerprint` column.
    """
    points = points.select("fingerprint")
    broadcast_nodes = points.sparkSession.sparkContext.broadcast(
        _build_shard_tree(points, shard_size).nodes
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(broadcast_nodes.value)
        for fingerprints in _batch_fingerprints(
            map(_to_unsigned_fingerprints, batches), shard_size
        ):
            for is_query, (shard_ids, routed) in enumerate(
                tree.route(fingerprints, max_distance)
            ):
                yield pa.record_batch(
                    {
                        "place": 2 * shard_ids + is_query,
                        "fingerprint": routed.view(np.int64),
                    }
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in _find_shard_pairs(batches, max_distance, shard_size):
            if len(left):
                a = np.minimum(left, right)
                b = np.maximum(left, right)
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    # `place` is 2 * shard id for a shard's own points and one more for its queries, so the points sort first.
    partitioned = points.mapInArrow(
        route_to_shards, "place long, fingerprint long"
    ).repartition(shiftright("place", 1))
    return partitioned.sortWithinPartitions("place").mapInArrow(
        search_shards, "a long, b long"
    )


def _build_shard_tree(points: DataFrame, shard_size: int) -> VantageTree:
    n_points = points.count()
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_points / shard_size),
        min(2 * parallelism, n_points // _MIN_SHARD_SIZE),
    )
    if n_shards <= 1:
        return VantageTree.grow(np.empty(0, np.uint64), 1)
    sample_size = min(n_shards * _SAMPLE_PER_SHARD, _MAX_SAMPLE, n_points)
    sample = points.sample(sample_size / n_points, seed=1).limit(_MAX_SAMPLE).toArrow()
    return VantageTree.grow(
        _to_unsigned_fingerprints(sample), max(1, len(sample) // n_shards)
    )


def _to_unsigned_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _batch_fingerprints(
    chunks: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Yield batches of about `batch_size` fingerprints to amortize the cost of a tree traversal."""
    buffer = np.empty(0, np.uint64)
    for chunk in chunks:
        buffer = np.concatenate((buffer, chunk))
        if len(buffer) >= batch_size:
            yield buffer
            buffer = buffer[:0]
    if len(buffer):
        yield buffer


def _find_shard_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int, batch_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield similar pairs within each shard, then matches for its queries. Input must be sorted by `place`."""

    def split_by_routing_key() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            routing_keys, first_indices = np.unique(
                batch["place"].to_numpy(), return_index=True
            )
            yield from zip(
                routing_keys,
                np.split(_to_unsigned_fingerprints(batch), first_indices[1:]),
            )

    tree = query_key = None
    for routing_key, group in groupby(split_by_routing_key(), itemgetter(0)):
        chunks = map(itemgetter(1), group)
        if routing_key % 2 == 0:
            points = np.concatenate(list(chunks))
            tree = VantageTree.grow(points, _LEAF_SIZE)
            query_key = routing_key + 1
            for left, right in tree.neighbours(points, max_distance):
                yield left[left < right], right[left < right]
        elif routing_key == query_key:
            for queries in _batch_fingerprints(chunks, batch_size):
                yield from tree.neighbours(queries, max_distance)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    Returns each row's doc_id, text_key, fingerprint (16 hex digits), group_key (unique per group) and
    component_id (the group's smallest doc_id, or null if all its ids are null).

    Null and blank texts form one group, and long texts are not truncated before hashing.
    Duplicate rows are all returned, in the same group. Other columns are ignored.
    """
    fingerprints = settle(compute_fingerprints(docs, shingle_words))
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_similar_pairs(points, max_distance, shard_size)
    roots = connected_components(
        edges.select(col("a").cast("string"), col("b").cast("string"))
    )
    components = roots.select(
        col("node").cast("long").alias("fingerprint"), col("root").cast("long")
    )
    min_ids = (
        components.join(points, "fingerprint")
        .groupBy("root")
        .agg(F.min("first_id").alias("group_first"))
    )
    assignments = points.join(
        lookup(components, materialize(min_ids), ["root"]), "fingerprint", "left"
    ).select(
        "fingerprint",
        coalesce("root", "fingerprint").alias("group_key"),
        coalesce("group_first", "first_id").alias("component_id"),
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    grouped = lookup(fingerprints, materialize(assignments), ["fingerprint"])
    return grouped.select(
        "doc_id", "text_key", hex_fingerprint, "group_key", "component_id"
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicates` group, preserving all columns.

    Ties are broken by row hash, and only one copy of identical rows is kept.
    """
    canonical_keys = groups.groupBy("group_key").agg(
        F.min(struct(doc_rank(), "text_key")).alias("first")
    )
    row_number = F.row_number().over(
        Window.partitionBy(DOC_KEY_COLUMNS).orderBy("row_hash")
    )
    rows = wrap_in_struct(docs).withColumn(
        "row_hash", xxhash64(to_json(col("row").dropFields("text")))
    )
    unique_rows = rows.withColumn("copy", row_number).filter(col("copy") == 1)
    return unique_rows.join(
        settle(canonical_keys.select("first.*")), DOC_KEY_COLUMNS, "left_semi"
    ).select("row.*")
