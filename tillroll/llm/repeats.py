"""Exact substring deduplication against earlier documents, using a depth-limited suffix sort.

Spark partitions the suffixes of the corpus into buckets of bounded size. Each bucket is radix-sorted
on the first `depth` bytes, and the groups that remain tied are exactly the duplicate windows.

A bucket skewed by a common passage is salted and sorted in parts. Each part resolves the windows that it
also finds in an earlier document, and only the rest are repartitioned, using a longer minimizer. The final
pass partitions by the whole window, which by then remains in only one document per part.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.batches import to_binary_array, gather, rebatch_by_text_size
from tillroll.llm.documents import doc_rank, settle, to_utf8_bytes
from tillroll.llm.suffix_sort import (
    DOC_RANK,
    OFFSET,
    SUFFIXES,
    VARIANT,
    SuffixRuns,
    group_equal_suffixes,
)
from tillroll.operators.frames import union_all
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

MIN_REPEAT_BYTES = 50

_KEY_COLUMNS = ["doc_rank", "variant"]
_BLOCKS_SCHEMA = "bucket long, facts binary, text binary"
# Runs with null text are confirmed duplicates. Runs with text are still unresolved.
_RUNS_SCHEMA = "doc_rank long, variant long, offset long, length long, text binary"
_PARTITION_BATCH_SIZE = 3 << 20


@dataclass(frozen=True)
class SortConfig:
    """Partitioning settings for the sort. They affect memory use and shuffle count, never the result.

    A task sorts about `bucket_suffixes` suffixes at a time. Each shuffle splits a batch at most `fan_out`
    ways to keep blocks large enough to compress; more buckets than that require additional shuffles.
    """

    bucket_suffixes: int = 1 << 20
    fan_out: int = 2048

    def __post_init__(self) -> None:
        if self.bucket_suffixes < 1 or self.fan_out < 2:
            raise ValueError(
                "bucket_suffixes must be at least 1, and fan_out at least 2"
            )

    def waves(self, n_buckets: int) -> list[range]:
        """Split the buckets into ranges to sort sequentially, as many as there are shuffles per suffix.

        A range's shuffle files are retained until it completes. With this many ranges, disk usage never
        exceeds that of a single shuffle of the whole corpus.
        """
        n_shuffles = 1
        while self.fan_out**n_shuffles < n_buckets:
            n_shuffles += 1
        return [
            range(*bounds)
            for bounds in pairwise(
                n_buckets * i // n_shuffles for i in range(n_shuffles + 1)
            )
        ]


def remove_repeats(
    docs: DataFrame, depth: int = MIN_REPEAT_BYTES, config: SortConfig = SortConfig()
) -> DataFrame:
    """Remove every byte covered by a `depth`-byte substring that also occurs in a document with a smaller id.

    Returns each row's doc_id, n_bytes, spans (maximal removed [start, end) byte ranges in the UTF-8 text)
    and kept (the remaining bytes). Substrings are matched against the input, not the deduplicated text.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored.
    """
    deduplicated = _remove_repeated_spans(docs, depth, config, whole_characters=False)
    return deduplicated.select(
        col("row.doc_id").cast("long").alias("doc_id"),
        octet_length(to_utf8_bytes("row.text")).cast("long").alias("n_bytes"),
        "cut.*",
    )


def deduplicate_substrings(
    docs: DataFrame, depth: int = MIN_REPEAT_BYTES, config: SortConfig = SortConfig()
) -> DataFrame:
    """Remove duplicate substrings from each text as in `remove_repeats`, preserving all columns.

    Partially removed characters are dropped entirely, as are documents that lose all their characters.
    Texts without duplicate substrings, including null and empty ones, are unchanged.
    """
    is_unchanged = size("cut.spans") == 0
    text = when(is_unchanged, col("row.text")).otherwise(col("cut.kept").cast("string"))
    deduplicated = _remove_repeated_spans(docs, depth, config, whole_characters=True)
    retained = deduplicated.filter(is_unchanged | (octet_length("cut.kept") > 0))
    return retained.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _remove_repeated_spans(
    docs: DataFrame, depth: int, config: SortConfig, whole_characters: bool
) -> DataFrame:
    """Return each document as a `row` struct, with a `cut` struct of its removed spans and remaining bytes."""
    if depth < 2:
        raise ValueError("depth must be at least 2")

    @arrow_udf("spans array<struct<start long, end long>>, kept binary")
    def remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
        spans = [_merge_spans(packed or ()) for packed in runs.to_pylist()]
        remaining = [
            _remove_spans(text, doc_spans, whole_characters)
            for text, doc_spans in zip(texts.to_pylist(), spans)
        ]
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        columns = [
            pa.array(spans, pa.list_(span_type)),
            pa.array(remaining, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "kept"])

    keyed = _with_document_key(docs)
    segments = keyed.select(
        *_KEY_COLUMNS, lit(0).cast("long").alias("offset"), to_utf8_bytes("row.text")
    )
    packed_run = shiftleft("offset", 32) + col("length")
    runs = (
        _find_repeated_runs(segments, depth, config)
        .groupBy(_KEY_COLUMNS)
        .agg(collect_set(packed_run).alias("runs"))
    )
    # Mark the UDF nondeterministic so a downstream filter doesn't make Spark evaluate it twice per row.
    remove_runs_once = remove_runs.asNondeterministic()
    joined = lookup(keyed, settle(runs), _KEY_COLUMNS, "left")
    return joined.select(
        "row", remove_runs_once(to_utf8_bytes("row.text"), "runs").alias("cut")
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Add a document key. Every suffix run stores it, so the text hash is included only for duplicate ids."""
    duplicate_ids = materialize(
        docs.groupBy(doc_rank()).count().filter(col("count") > 1)
    )
    joined = lookup(
        docs.select(doc_rank(), struct("*").alias("row")),
        duplicate_ids,
        ["doc_rank"],
        "left",
    )
    variant = when(col("count") > 1, xxhash64(to_utf8_bytes("row.text"))).otherwise(0)
    return joined.select("doc_rank", variant.alias("variant"), "row")


def _find_repeated_runs(
    segments: DataFrame, depth: int, config: SortConfig
) -> DataFrame:
    """Return possibly overlapping byte ranges (doc_rank, variant, offset, length) covering all duplicates."""
    segments = segments.filter(octet_length("text") >= depth)
    duplicate_runs = []
    for minimizer_length in (math.ceil(depth / 4), math.ceil(depth * 0.6), depth):
        n_suffixes = (
            segments.agg(F.sum(octet_length("text") - (depth - 1))).first()[0] or 0
        )
        if duplicate_runs and not n_suffixes:
            break
        parallelism = segments.sparkSession.sparkContext.defaultParallelism
        partitioner = _SuffixPartitioner(
            depth,
            minimizer_length,
            max(parallelism, math.ceil(n_suffixes / config.bucket_suffixes)),
        )
        runs = union_all(
            map(settle, _sort_bucket_batches(segments, partitioner, config))
        )
        duplicate_runs.append(runs.filter(isnull("text")).drop("text"))
        segments = runs.filter(isnotnull("text")).drop("length")
    return union_all(duplicate_runs)


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Assigns suffixes to buckets using minimizers of `anchor` bytes."""

    depth: int
    anchor: int
    buckets: int

    def stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[SuffixRuns]:
        for batch in rebatch_by_text_size(batches, _PARTITION_BATCH_SIZE):
            yield SuffixRuns.cut(batch, self.depth, self.anchor, self.buckets)


def _sort_bucket_batches(
    segments: DataFrame, partitioner: _SuffixPartitioner, config: SortConfig
) -> Iterator[DataFrame]:
    """Sort each range of buckets and yield the resulting runs."""
    skewed_buckets = (
        _get_skewed_buckets(segments, partitioner, config)
        if partitioner.anchor < partitioner.depth
        else None
    )
    for bucket_range in config.waves(partitioner.buckets):
        blocks = _build_blocks(segments, partitioner, config, bucket_range)
        if skewed_buckets is None:
            blocks = blocks.withColumn("parts", lit(1))
        else:
            blocks = blocks.join(skewed_buckets, "bucket", "left").fillna({"parts": 1})
        yield _group_by_salted_bucket(blocks, col("parts")).applyInArrow(
            lambda part: _sort_part(part, partitioner.depth), _RUNS_SCHEMA
        )


def _get_skewed_buckets(
    segments: DataFrame, partitioner: _SuffixPartitioner, config: SortConfig
) -> DataFrame:
    """Return the buckets that exceed twice the target size and the number of parts each needs."""

    def compute_bucket_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffix_runs in partitioner.stretches(batches):
            run_sizes = pa.table(
                {"bucket": suffix_runs.buckets(), "size": suffix_runs.facts[SUFFIXES]}
            )
            yield from run_sizes.group_by("bucket", use_threads=False).aggregate(
                [("size", "sum")]
            ).to_batches()

    n_parts = ceil(F.sum("size_sum") / config.bucket_suffixes).alias("parts")
    buckets = (
        segments.mapInArrow(compute_bucket_sizes, "bucket long, size_sum long")
        .groupBy("bucket")
        .agg(n_parts)
    )
    return settle(buckets.filter(col("parts") > 2))


def _build_blocks(
    segments: DataFrame,
    partitioner: _SuffixPartitioner,
    config: SortConfig,
    bucket_range: range,
    buckets_per_block: int = 1,
) -> DataFrame:
    """Pack the suffix runs in `bucket_range` into blocks that each cover `buckets_per_block` buckets.

    A block's `origin` determines its salt within a bucket. A task retried after executor loss assigns
    the same runs to the same origin, regardless of input order.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            runs.within(bucket_range).pack(buckets_per_block)
            for runs in partitioner.stretches(batches)
        )

    buckets_per_parent = buckets_per_block * config.fan_out
    if partitioner.buckets <= buckets_per_parent:
        blocks = segments.sortWithinPartitions(*_KEY_COLUMNS, "offset").mapInArrow(
            pack_blocks, _BLOCKS_SCHEMA
        )
        return blocks.withColumn("origin", monotonically_increasing_id())

    def split_blocks(part: pa.Table) -> pa.Table:
        blocks = pa.table(
            SuffixRuns.unpack(part, partitioner.depth).pack(buckets_per_block)
        )
        return blocks.append_column("origin", pa.repeat(part["part"][0], len(blocks)))

    n_parts = math.ceil(
        buckets_per_parent * config.bucket_suffixes / _PARTITION_BATCH_SIZE
    )
    parent_blocks = _build_blocks(
        segments, partitioner, config, bucket_range, buckets_per_parent
    )
    return _group_by_salted_bucket(parent_blocks, lit(n_parts)).applyInArrow(
        split_blocks, f"{_BLOCKS_SCHEMA}, origin long"
    )


def _sort_part(blocks: pa.Table, depth: int) -> pa.Table:
    runs = []
    for cell in SuffixRuns.unpack(blocks, depth).cells():
        suffixes = cell.suffixes()
        tied, group_ids = group_equal_suffixes(cell.data, suffixes, depth)
        ranks = cell.facts[DOC_RANK][cell.owners(tied)]
        min_ranks = np.minimum.reduceat(
            ranks, np.flatnonzero(np.diff(group_ids, prepend=-1))
        )
        duplicates = np.sort(tied[ranks > min_ranks[group_ids]])
        runs.append(_encode_runs(cell, duplicates, with_text=False))
        if blocks["parts"][0].as_py() > 1:
            unresolved = np.delete(suffixes, np.searchsorted(suffixes, duplicates))
            runs.append(_encode_runs(cell, unresolved, with_text=True))
    return pa.concat_tables(runs).combine_chunks()


def _group_by_salted_bucket(blocks: DataFrame, n_parts: Column) -> GroupedData:
    return blocks.withColumn("part", pmod(xxhash64("origin"), n_parts)).groupBy(
        "bucket", "part"
    )


def _encode_runs(
    suffix_runs: SuffixRuns, suffixes: np.ndarray, with_text: bool
) -> pa.Table:
    """Run-length encode ascending suffix offsets as _RUNS_SCHEMA rows, one per run of consecutive offsets."""
    first_indices = np.flatnonzero(np.diff(suffixes, prepend=-2) != 1)
    starts = suffixes[first_indices]
    lengths = np.diff(first_indices, append=len(suffixes)) + suffix_runs.depth - 1
    run_indices = suffix_runs.owners(starts)
    metadata = suffix_runs.facts[:, run_indices]
    text = pa.nulls(len(starts), pa.binary())
    if with_text:
        text = to_binary_array(gather(suffix_runs.data, starts, lengths), lengths)
    return pa.table(
        {
            "doc_rank": metadata[DOC_RANK],
            "variant": metadata[VARIANT],
            "offset": metadata[OFFSET] + starts - suffix_runs.starts[run_indices],
            "length": lengths,
            "text": text,
        }
    )


def _merge_spans(packed_runs: list[int]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent runs, packed as (offset << 32) + length, into (start, end) spans."""
    spans = []
    for run in sorted(packed_runs):
        start, length = divmod(run, 1 << 32)
        if not spans or start > spans[-1][1]:
            spans.append((start, start + length))
        elif start + length > spans[-1][1]:
            spans[-1] = (spans[-1][0], start + length)
    return spans


def _remove_spans(
    text: bytes, spans: list[tuple[int, int]], whole_characters: bool
) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    segments = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    if whole_characters:
        segments = [segment.decode(errors="ignore").encode() for segment in segments]
    return b"".join(segments)
