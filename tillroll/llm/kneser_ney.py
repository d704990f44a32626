"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored as sorted hash arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tillroll.llm.batches import (
    HASH_MULTIPLIER,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
)

# Start-of-text padding symbol, outside the Unicode range.
_START_SYMBOL = 0x110000
# Characters unseen in a language fall back to a uniform distribution over this many symbols.
ALPHABET_SIZE = 0x10000


@dataclass(frozen=True)
class _DistinctNGrams:
    """The distinct n-grams of one order, sorted by hash.

    Each has a context (all but its last character) and a lower-order suffix (all but its first).
    `context_of` indexes into `contexts`, and `shorter` indexes into the n-grams of the next lower order.
    """

    hashes: np.ndarray
    contexts: np.ndarray
    context_of: np.ndarray
    shorter: np.ndarray


@dataclass(frozen=True)
class NGrams:
    """The n-grams ending at each character of a batch of texts, from unigrams to the highest order.

    `uses` holds the index of each character's highest-order n-gram, and `lengths` each text's character count.
    """

    levels: tuple[_DistinctNGrams, ...]
    uses: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[str], order: int) -> Self:
        lengths = np.array([len(text) for text in texts], np.int64)
        pad_length = order - 1
        padded = "".join("\0" * pad_length + text for text in texts)
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").copy()
        text_offsets = lengths_to_offsets(lengths + pad_length)[:-1]
        code_points[concat_ranges(text_offsets, np.full(len(texts), pad_length))] = (
            _START_SYMBOL
        )
        starts = concat_ranges(text_offsets, lengths)
        count = len(code_points) - pad_length
        encoded = pa.array(
            _hash_columns([code_points[i:][:count] for i in range(order)], count)[
                starts
            ]
        ).dictionary_encode()
        encoded_indices = encoded.indices.to_numpy()
        distinct_starts = np.empty(len(encoded.dictionary), np.int64)
        distinct_starts[encoded_indices] = starts

        columns = [code_points[distinct_starts + i] for i in range(order)]
        levels = []
        ngram_indices = np.zeros(len(distinct_starts), np.int64)
        for length in range(1, order + 1):
            suffix = columns[-length:]
            hashes, first, inverse = np.unique(
                _hash_columns(suffix, len(distinct_starts)),
                return_index=True,
                return_inverse=True,
            )
            contexts = np.unique(
                _hash_columns(suffix[:-1], len(distinct_starts))[first],
                return_inverse=True,
            )
            levels.append(_DistinctNGrams(hashes, *contexts, ngram_indices[first]))
            ngram_indices = inverse
        return cls(tuple(levels), ngram_indices.take(encoded_indices), lengths)


def _hash_columns(columns: list[np.ndarray], num_rows: int) -> np.ndarray:
    hashes = np.ones(num_rows, np.uint64)
    for column in columns:
        hashes += column
        hashes *= HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class _NGramLevel:
    """One order's discounted n-gram probabilities (`shares`) and context backoff weights (`reserves`)."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    reserves: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model for one language, with levels from unigrams to the highest order."""

    levels: tuple[_NGramLevel, ...]

    @classmethod
    def estimate(cls, train_ngrams: NGrams) -> Self:
        """Fit the model using raw counts for the highest order and continuation counts for lower orders."""
        counts = np.bincount(train_ngrams.uses)
        levels = []
        for ngrams in reversed(train_ngrams.levels):
            context_totals = np.bincount(ngrams.context_of, counts)
            n1 = np.sum(counts == 1) + 1
            n2 = np.sum(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            discounted_probs = (counts - discount) / context_totals[ngrams.context_of]
            backoff_weights = discount * np.bincount(ngrams.context_of) / context_totals
            levels.append(
                _NGramLevel(
                    ngrams.hashes, discounted_probs, ngrams.contexts, backoff_weights
                )
            )
            counts = np.bincount(ngrams.shorter)
        return cls(tuple(reversed(levels)))

    def bits(self, text_ngrams: NGrams) -> np.ndarray:
        """Return the negative log2 probability of each character given its preceding context."""
        probs = np.array([1 / ALPHABET_SIZE])
        for level, ngrams in zip(self.levels, text_ngrams.levels, strict=True):
            context_idx = find_sorted(level.contexts, ngrams.contexts)
            ngram_idx = find_sorted(level.grams, ngrams.hashes)
            backoff = np.where(context_idx >= 0, level.reserves[context_idx], 1)
            probs = (
                np.where(ngram_idx >= 0, level.shares[ngram_idx], 0)
                + backoff[ngrams.context_of] * probs[ngrams.shorter]
            )
        return (-np.log2(probs)).take(text_ngrams.uses)
