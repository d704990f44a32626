"""Depth-limited suffix sorting and a compact serialization format for shuffling suffixes.

Suffixes are compared only by their window: their first `depth` bytes. They are partitioned into buckets
by the window's minimizer, the fixed-length substring with the smallest hash. Equal windows have equal
minimizers, so they land in the same bucket. Adjacent windows usually share a minimizer too, so they are
shuffled as one run of text instead of `depth` bytes each (Roberts et al., Bioinformatics 2004).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard

from tillroll.llm.batches import (
    HASH_MULTIPLIER,
    flatten_bytes,
    gather,
    lengths_to_offsets,
    concat_ranges,
)

# Row indices into the SuffixRuns.facts metadata array.
DOC_RANK, VARIANT, OFFSET, SUFFIXES, CELL = range(5)
_METADATA_BYTES = 5 * 8
# A bucket is shuffled as a unit, but sorted in sub-buckets (cells) small enough to fit in the CPU cache.
_CELLS_PER_BUCKET = 32


def _sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def group_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes at the given offsets by their first `depth` bytes, using an MSD radix sort.

    Each pass sorts every group by its next digit and drops singletons. Returns the remaining suffixes
    in sorted order and their group ids; suffixes in the same group have equal windows.
    """
    words = _sliding_uint64_view(data, ">")
    group_ids = np.zeros(len(suffixes), np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        # Each 64-bit key packs (group id, digit, suffix index). The digit takes as many bytes as fit.
        index_bits = len(suffixes).bit_length()
        digit_bytes = min(
            (64 - index_bits - int(group_ids[-1]).bit_length()) // 8,
            depth - sorted_bytes,
        )
        keys = words[sorted_bytes:][suffixes] >> (64 - 8 * digit_bytes)
        keys |= group_ids << (8 * digit_bytes)
        keys <<= index_bits
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()

        digits = keys >> index_bits
        is_boundary = np.concatenate(([True], digits[1:] != digits[:-1], [True]))
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        suffixes = suffixes[keys[tied].view(np.int64) & ((1 << index_bits) - 1)]
        group_ids = np.cumsum(is_boundary[tied], dtype=np.uint64) - 1
        sorted_bytes += digit_bytes
    return suffixes, group_ids.view(np.int64)


def _compute_window_minimizers(
    data: np.ndarray, depth: int, minimizer_length: int
) -> np.ndarray:
    """Return the minimum hash of the `minimizer_length`-byte substrings in each window of `data`."""
    words = _sliding_uint64_view(data, "<")
    n_substrings = len(data) - minimizer_length + 1
    hashes = words[:n_substrings] << (8 * max(0, 8 - minimizer_length))
    hashes *= HASH_MULTIPLIER
    for offset in range(8, minimizer_length, 8):
        hashes += words[min(offset, minimizer_length - 8) :][:n_substrings]
        hashes *= HASH_MULTIPLIER
    n_covered = 1
    n_candidates = depth - minimizer_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:], out=hashes[:-step])
        n_covered += step
    return hashes


@dataclass(frozen=True)
class SuffixRuns:
    """Runs of consecutive suffixes. Run i has metadata `facts[:, i]` and text starting at `data[starts[i]]`."""

    data: np.ndarray
    starts: np.ndarray
    facts: np.ndarray
    depth: int

    @classmethod
    def cut(
        cls, segments: pa.RecordBatch, depth: int, minimizer_length: int, n_buckets: int
    ) -> Self:
        """Split (doc_rank, variant, offset, text) rows of at least `depth` bytes where the minimizer changes."""
        data, bounds = flatten_bytes(segments["text"])
        minimizers = _compute_window_minimizers(data, depth, minimizer_length)
        is_boundary = np.concatenate(
            ([True], minimizers[1:] != minimizers[:-1], [True])
        )
        window_ends = bounds[1:] - depth + 1
        is_boundary[bounds[:-1]] = is_boundary[window_ends] = True
        split_points = np.flatnonzero(is_boundary)
        segment_indices = np.searchsorted(bounds, split_points[:-1], "right") - 1
        in_bounds = split_points[:-1] < window_ends[segment_indices]
        starts = split_points[:-1][in_bounds]
        segment_indices = segment_indices[in_bounds]
        metadata = (
            segments["doc_rank"].to_numpy()[segment_indices],
            segments["variant"].to_numpy()[segment_indices],
            segments["offset"].to_numpy()[segment_indices]
            + starts
            - bounds[segment_indices],
            np.diff(split_points)[in_bounds],
            ((minimizers[starts] * HASH_MULTIPLIER) >> 24).view(np.int64)
            % (n_buckets * _CELLS_PER_BUCKET),
        )
        return cls(data, starts, np.stack(metadata), depth)

    @classmethod
    def unpack(cls, blocks: pa.Table, depth: int) -> Self:
        """Deserialize and concatenate blocks produced by `pack`."""
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = [
            np.frombuffer(decompress(compressed), np.uint8)
            for compressed in blocks["facts"].to_pylist()
        ]
        metadata = (
            np.hstack([plane.reshape(_METADATA_BYTES, -1) for plane in byte_planes])
            .T.copy()
            .view("<i8")
            .T
        )
        data = np.frombuffer(
            b"".join(map(decompress, blocks["text"].to_pylist())), np.uint8
        )
        return cls(
            data,
            lengths_to_offsets(metadata[SUFFIXES] + depth - 1)[:-1],
            metadata,
            depth,
        )

    def pack(self, buckets_per_block: int) -> pa.RecordBatch:
        """Serialize to one compressed (bucket, facts, text) row per `buckets_per_block` consecutive buckets."""
        order = np.argsort(self.buckets() // buckets_per_block, kind="stable")
        metadata = np.ascontiguousarray(self.facts.T[order], "<i8")
        lengths = metadata[:, SUFFIXES] + self.depth - 1
        text = gather(self.data, self.starts[order], lengths)
        offsets = lengths_to_offsets(lengths)
        buckets, counts = np.unique(
            self.buckets() // buckets_per_block, return_counts=True
        )
        block_bounds = list(pairwise(lengths_to_offsets(counts)))
        # Most metadata bytes are constant within a block, so they compress well once transposed into byte planes.
        byte_planes = metadata.view(np.uint8).T
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.record_batch(
            {
                "bucket": buckets,
                "facts": [
                    compress(byte_planes[:, start:end].tobytes())
                    for start, end in block_bounds
                ],
                "text": [
                    compress(text[offsets[start] : offsets[end]])
                    for start, end in block_bounds
                ],
            },
            pa.schema(
                {"bucket": pa.int64(), "facts": pa.binary(), "text": pa.binary()}
            ),
        )

    def buckets(self) -> np.ndarray:
        return self.facts[CELL] // _CELLS_PER_BUCKET

    def within(self, bucket_range: range) -> Self:
        """Return the runs whose bucket is in `bucket_range`."""
        bucket_ids = self.buckets()
        in_range = (bucket_range.start <= bucket_ids) & (bucket_ids < bucket_range.stop)
        return replace(
            self, starts=self.starts[in_range], facts=self.facts[:, in_range]
        )

    def cells(self) -> Iterator[Self]:
        """Yield the runs of each cell, with `data` holding only that cell's text."""
        order = np.argsort(self.facts[CELL])
        for run_indices in np.split(
            order, np.flatnonzero(np.diff(self.facts[CELL][order])) + 1
        ):
            metadata = np.ascontiguousarray(self.facts[:, run_indices])
            lengths = metadata[SUFFIXES] + self.depth - 1
            data = gather(self.data, self.starts[run_indices], lengths)
            yield replace(
                self, data=data, starts=lengths_to_offsets(lengths)[:-1], facts=metadata
            )

    def suffixes(self) -> np.ndarray:
        """Return the offsets of all suffixes in `data`, in ascending order."""
        return concat_ranges(self.starts, self.facts[SUFFIXES])

    def owners(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the index of the run containing each suffix."""
        return np.searchsorted(self.starts, suffixes, "right") - 1
