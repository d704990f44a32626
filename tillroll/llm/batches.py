"""NumPy and Arrow helpers for processing batches of UTF-8 texts within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than a batch's text, so this limit bounds task memory.
BATCH_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` of `text`. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in chunks(pc.binary_length(batch["text"]).to_numpy(), max_bytes):
            yield batch[row_slice]
    # The Python worker is reused, and its next task may need the memory for non-Arrow allocations.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(lengths))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=np.float64
    )
    return sums


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, as in `lengths_to_offsets`."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """Split `data` into an Arrow array of consecutive byte strings with the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given slices of `data`, which may overlap."""
    return pa.LargeListViewArray.from_arrays(starts, lengths, data).flatten().to_numpy()


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase the ASCII letters in each byte string."""
    data, offsets = flatten_bytes(texts)
    return to_binary_array(data.tobytes().lower(), np.diff(offsets))


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII `separators`, and return all words in order with the word count per text."""
    data, offsets = flatten_bytes(texts)
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    prev_in_word = np.concatenate(([False], in_word))
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    lengths = np.diff(np.flatnonzero(is_word_start[in_word]), append=len(word_bytes))
    return to_binary_array(word_bytes, lengths), np.diff(
        np.searchsorted(np.flatnonzero(is_word_start), offsets)
    )


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted `keys`, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)
