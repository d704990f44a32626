"""Apply byte-pair merges to words, lowest rank first, breaking ties by leftmost position."""

import heapq
from collections.abc import Sequence

import numpy as np

from tillroll.llm.batches import find_sorted, lengths_to_offsets, concat_ranges

# Repeatedly scanning for the minimum rank is quadratic in word length, so longer words use a heap.
SHORT_WORD = 64


class MergeTable:
    """BPE merge rules, built from (left, right, merged) token IDs in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._no_merge = len(merges)
        self._pairs = np.array(sorted(self._rank_of), np.int64)
        self._ranks = np.array(
            [*map(self._rank_of.get, self._pairs.tolist()), self._no_merge]
        )
        self._joined = np.array([merged_id for *_, merged_id in merges], np.int64)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given as flattened symbol IDs. Return flattened token IDs and the token count per word."""
        tokens = symbols.astype(np.int64)
        counts = lengths.copy()
        starts = lengths_to_offsets(lengths)[:-1]
        self._merge_in_rank_arrays(tokens, counts, starts)
        for word in np.flatnonzero(lengths > SHORT_WORD):
            merged = self._merge_through_heap(
                tokens[starts[word] :][: lengths[word]].tolist()
            )
            tokens[starts[word] :][: len(merged)], counts[word] = merged, len(merged)
        return tokens[concat_ranges(starts, counts)], counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[find_sorted(self._pairs, left << 32 | right)]

    def _merge_in_rank_arrays(
        self, tokens: np.ndarray, counts: np.ndarray, starts: np.ndarray
    ) -> None:
        """Merge short words in place, processing all words with the same token count in one vectorised step.

        Each word has one row in `parts`, holding its current tokens, and one in `ranks`, holding the rank
        of merging each token with the next. A step finds each row's minimum rank, merges that pair and
        recomputes the two ranks adjacent to the merged token.
        """
        max_width = int(counts[counts <= SHORT_WORD].max(initial=0))
        words = np.empty(0, np.int64)
        parts = ranks = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(counts == width)
            columns = np.arange(width)
            symbols = tokens[starts[new_words, None] + columns]
            pair_ranks = np.full_like(symbols, self._no_merge)
            pair_ranks[:, :-1] = self._rank(symbols[:, :-1], symbols[:, 1:])
            words = np.concatenate((words, new_words))
            parts, ranks = np.vstack((parts, symbols)), np.vstack((ranks, pair_ranks))

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), merge_pos]
            done = min_ranks == self._no_merge
            tokens[starts[words[done], None] + columns], counts[words[done]] = (
                parts[done],
                width,
            )

            keep_mask = ~done[:, None] & (columns != merge_pos[:, None] + 1)
            words, merge_pos, rows = (
                words[~done],
                merge_pos[~done],
                np.arange(np.sum(~done)),
            )
            parts, ranks = (
                values[keep_mask].reshape(len(words), width - 1)
                for values in (parts, ranks)
            )
            parts[rows, merge_pos], ranks[rows, merge_pos] = (
                self._joined[min_ranks[~done]],
                self._no_merge,
            )
            for left in (merge_pos - 1, merge_pos):
                in_bounds = (left >= 0) & (left < width - 2)
                row, column = rows[in_bounds], left[in_bounds]
                ranks[row, column] = self._rank(
                    parts[row, column], parts[row, column + 1]
                )

    def _merge_through_heap(self, parts: list[int | None]) -> list[int]:
        """Merge one word using a min-heap and a linked list, in the same order as `_merge_in_rank_arrays`."""
        next_pos = list(range(1, len(parts) + 1))
        prev_pos = list(range(-1, len(parts)))

        def rank_at(start: int) -> int | None:
            if start < 0 or parts[start] is None or next_pos[start] == len(parts):
                return None
            return self._rank_of.get(parts[start] << 32 | parts[next_pos[start]])

        heap = sorted(
            (rank, start)
            for start in range(len(parts))
            if (rank := rank_at(start)) is not None
        )
        while heap:
            min_rank, start = heapq.heappop(heap)
            if rank_at(start) == min_rank:
                deleted = next_pos[start]
                parts[start], parts[deleted] = int(self._joined[min_rank]), None
                next_pos[start], prev_pos[next_pos[deleted]] = next_pos[deleted], start
                for left in (prev_pos[start], start):
                    if (rank := rank_at(left)) is not None:
                        heapq.heappush(heap, (rank, left))
        return [part for part in parts if part is not None]
