"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each row is a segment: a few megabytes of documents whose words
are numbered consecutively, with a posting list for every term. Frequent terms therefore cause no skew,
and neither indexing nor searching needs a shuffle. A stored index can serve any number of searches
without rereading the texts.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillroll.llm.batches import (
    chunks,
    lower_ascii,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    rebatch_by_text_size,
)
from tillroll.llm.documents import doc_id, text_key, to_utf8_bytes
from tillroll.operators.frames import union_all
from tillroll.sources.scratch import materialize

SEGMENT_BYTES = 4 << 20
# Amount of query text a task holds in memory. Larger query sets take multiple passes over the index.
QUERY_BLOCK_BYTES = 4 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CANDIDATE_BATCH_SIZE = 1 << 20
# `positions` concatenates each term's sorted posting list as 32-bit integers; `frequencies` holds their lengths.
_SEGMENT_SCHEMA = """doc_ids array<long>, text_keys array<long>, doc_words array<long>,
    terms array<binary>, frequencies array<int>, positions binary"""
_MATCHES_SCHEMA = "doc_id long, text_key long, item_id string, start long, end long"
# Segments are large rows, so use small row groups to limit how many a reader holds in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word of every row, write the index to the new directory `path`, and read it back.

    A null text has no words, and a text larger than `segment_bytes` gets its own segment. Rows with null
    or duplicate IDs are indexed normally. Other columns are ignored.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_index_segment, rebatch_by_text_size(batches, segment_bytes))

    texts_df = docs.select(doc_id(), text_key(), to_utf8_bytes())
    texts_df.mapInArrow(build_segments, _SEGMENT_SCHEMA).write.options(
        **_SMALL_ROW_GROUP_OPTIONS
    ).parquet(path)
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(path)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return doc_id, text_key and n_words for each indexed row, without reading the postings."""
    docs = index.select(inline(arrays_zip("doc_ids", "text_keys", "doc_words")))
    return docs.toDF("doc_id", "text_key", "n_words")


def search(
    index: DataFrame,
    items: DataFrame,
    window_size: int | None = None,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find phrases from (item_id, text) rows, returning doc_id, text_key, item_id (as a string), start and end.

    An item's phrases are its sliding windows of `window_size` words. The whole item is one phrase if it is
    shorter or `window_size` is unset; an item with no words has none. A phrase matches where its words
    appear in order, with at most `slop` intervening words in total. Each start is paired with its earliest
    end (exclusive); both are zero-based word offsets in the document. Duplicate documents produce
    duplicate matches.
    """
    items = materialize(
        items.select(col("item_id").cast("string"), to_utf8_bytes()).distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1) / block_bytes
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return union_all(
        materialize(
            _search_block(
                index,
                _Phrases.of(items.filter(block_id == i).toArrow(), window_size),
                slop,
            )
        )
        for i in range(num_blocks)
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the term ID of each word, and the word count of each text."""
    words, word_counts = split_words(lower_ascii(texts), _SEPARATORS)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), word_counts


def _build_index_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    terms, term_ids, word_counts = _dictionary_encode_words(docs["text"])
    postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    list_values = {
        "doc_ids": docs["doc_id"],
        "text_keys": docs["text_key"],
        "doc_words": word_counts,
        "terms": terms,
        "frequencies": np.bincount(term_ids).astype(np.int32),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_values.items()
    }
    return pa.record_batch({**columns, "positions": [postings.astype("<u4").tobytes()]})


@dataclass(frozen=True)
class _Phrases:
    """Distinct query phrases, with one matrix per phrase length. Each row is an item index followed by term IDs."""

    item_ids: pa.Array
    terms: pa.Array
    by_length: list[np.ndarray]

    @classmethod
    def of(cls, items: pa.Table, window_size: int | None) -> Self:
        terms, term_ids, word_counts = _dictionary_encode_words(
            items["text"].combine_chunks()
        )
        lengths = np.minimum(word_counts, window_size) if window_size else word_counts
        item_offsets = lengths_to_offsets(word_counts)
        by_length = []
        for length in np.unique(lengths[lengths > 0]):
            item_idx = np.flatnonzero(lengths == length)
            phrase_counts = word_counts[item_idx] - length + 1
            matrix = term_ids[
                concat_ranges(item_offsets[item_idx], phrase_counts)[:, None]
                + np.arange(length)
            ]
            rows = np.column_stack(
                (np.repeat(item_idx, phrase_counts).astype(np.int32), matrix)
            )
            by_length.append(np.unique(rows, axis=0))
        return cls(items["item_id"].combine_chunks(), terms, by_length)


class _Postings:
    """One segment's posting lists for the query terms, as sorted keys packed as `term_id << 32 | position`."""

    def __init__(self, segment: pa.RecordBatch, terms: pa.Array):
        segment_freqs = segment["frequencies"].flatten().to_numpy()
        term_idx = (
            pc.index_in(terms, segment["terms"].flatten())
            .fill_null(len(segment_freqs))
            .to_numpy()
        )
        self.frequencies = np.append(segment_freqs, 0)[term_idx]
        self.firsts = lengths_to_offsets(self.frequencies)
        positions = np.frombuffer(segment["positions"][0].as_buffer(), "<u4")
        self.positions = positions[
            concat_ranges(lengths_to_offsets(segment_freqs)[term_idx], self.frequencies)
        ].astype(np.int64)
        keys = np.repeat(np.arange(len(terms)) << 32, self.frequencies) + self.positions
        self.keys = np.append(keys, len(terms) << 32)
        self.doc_starts = lengths_to_offsets(segment["doc_words"].flatten().to_numpy())

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or a position past the segment if none."""
        base = terms.astype(np.int64) << 32
        return (
            self.keys[
                np.searchsorted(
                    self.keys, base + np.minimum(min_positions, self.doc_starts[-1])
                )
            ]
            - base
        )

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (row of `phrases`, document index, start, end) arrays, checking candidates in bounded batches."""
        candidate_rows = np.flatnonzero(self.frequencies[phrases].all(axis=1))
        rarest_first = np.argsort(self.frequencies[phrases[candidate_rows]], axis=1)
        rarest_terms = phrases[candidate_rows, rarest_first[:, 0]]
        for chunk in chunks(
            self.frequencies[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_idx, start = self._intersect(
                phrases[candidate_rows[chunk]], rarest_first[chunk], slop
            )
            row_idx = candidate_rows[chunk][phrase_idx]
            last_pos = start
            for column in range(1, phrases.shape[1]):
                last_pos = self.next_position(phrases[row_idx, column], last_pos + 1)
            doc_idx = np.searchsorted(self.doc_starts, start, "right") - 1
            is_match = (last_pos - start < phrases.shape[1] + slop) & (
                last_pos < self.doc_starts[doc_idx + 1]
            )
            doc_start = self.doc_starts[doc_idx[is_match]]
            yield row_idx[is_match], doc_idx[is_match], start[
                is_match
            ] - doc_start, last_pos[is_match] + 1 - doc_start

    def _intersect(
        self, phrases: np.ndarray, order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect posting lists, each shifted by its term's offset, to get (phrase index, start) candidates."""
        rarest_terms = phrases[np.arange(len(phrases)), order[:, 0]]
        phrase_idx = np.repeat(np.arange(len(phrases)), self.frequencies[rarest_terms])
        start = (
            self.positions[
                concat_ranges(self.firsts[rarest_terms], self.frequencies[rarest_terms])
            ]
            - order[phrase_idx, 0]
        )
        candidate_starts = np.maximum(start[:, None] - np.arange(slop + 1), 0)
        phrase_idx, start = np.divmod(
            np.unique(phrase_idx[:, None] << 32 | candidate_starts), 1 << 32
        )
        for offsets in order.T:
            offset = offsets[phrase_idx]
            gap = (
                self.next_position(phrases[phrase_idx, offset], start + offset)
                - start
                - offset
            )
            within_slop = gap <= np.where(offset > 0, slop, 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start


def _search_block(index: DataFrame, phrases: _Phrases, slop: int) -> DataFrame:
    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (
            batch.slice(row_idx, 1)
            for batch in batches
            for row_idx in range(len(batch))
        ):
            postings = _Postings(segment, phrases.terms)
            for matrix in phrases.by_length:
                for row_idx, doc_idx, start, end in postings.occurrences(
                    matrix[:, 1:], slop
                ):
                    yield pa.record_batch(
                        {
                            "doc_id": segment["doc_ids"].flatten().take(doc_idx),
                            "text_key": segment["text_keys"].flatten().take(doc_idx),
                            "item_id": phrases.item_ids.take(matrix[row_idx, 0]),
                            "start": start,
                            "end": end,
                        }
                    )

    return index.mapInArrow(find_matches, _MATCHES_SCHEMA)
