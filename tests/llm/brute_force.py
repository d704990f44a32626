"""Brute-force reference implementations of the operators, in plain Python over (doc_id, text) rows."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

import xxhash

Rows = Sequence[tuple[int | None, str | None]]


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def sliding_windows(values: Sequence, size: int) -> list:
    return [values[start : start + size] for start in range(len(values) - size + 1)]


def compute_simhash(text: str | None) -> int:
    words = extract_words(lowercase_ascii(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_near_duplicates(rows: Rows, max_distance: int = 2) -> list[tuple]:
    """Cluster rows by SimHash Hamming distance and return (doc_id, fingerprint, component_id) for each."""
    fingerprints = [compute_simhash(text) for _, text in rows]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= max_distance:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    ids_by_component = defaultdict(list)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_component[min(components[fingerprint])] += (
            [] if doc_id is None else [doc_id]
        )
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(ids_by_component[min(components[fingerprint])], default=None),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def remove_repeated_spans(rows: Rows, min_length: int = 50) -> list[tuple]:
    """Remove spans of at least `min_length` bytes that also occur in a document with a lower ID (nulls last).

    Return (doc_id, n_bytes, spans, kept) for each row.
    """
    ranked_texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, text in sorted(ranked_texts, reverse=True):
        min_rank_by_window.update(
            dict.fromkeys(sliding_windows(text, min_length), rank)
        )
    results = []
    for (doc_id, _), (rank, text) in zip(rows, ranked_texts):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, min_length)):
            if min_rank_by_window[window] < rank:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, removed in zip(text, removal_mask) if not removed),
            )
        )
    return results


def compute_text_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for `text`."""
    words = tuple(extract_words(text))
    lines = sorted(line for line in (text or "").split("\n") if extract_words(line))
    trigram_counts = Counter(sliding_windows(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(len(list(occurrences)) - 1 for _, occurrences in groupby(lines)),
        len(
            {
                position
                for start in repeat_starts
                for position in range(start, start + 3)
            }
        ),
    )


def compute_contamination(rows: Rows, items: Rows, ngram_size: int = 13) -> list[tuple]:
    """Match rows against benchmark n-grams and return (doc_id, n_words, n_hit, items, contaminated) for each."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        terms = tuple(extract_terms(text))
        for ngram in (
            sliding_windows(terms, min(ngram_size, len(terms))) if terms else []
        ):
            item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        terms = tuple(extract_terms(text))
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(sliding_windows(terms, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        sorted_ids = tuple(sorted(map(str, matched_ids)))
        results.append(
            (
                doc_id,
                len(terms),
                len(hit_positions),
                sorted_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(terms),
            )
        )
    return results


def compute_unigram_scores(
    rows: Rows, training_texts: Iterable[str | None]
) -> list[tuple]:
    """Return (n_tokens, n_known, train_tokens, log10 probability) for each row under a smoothed unigram model."""

    def tokenize(text: str | None) -> list[str | None]:
        return [*extract_words(lowercase_ascii(text)), None]

    token_counts = Counter(token for text in training_texts for token in tokenize(text))
    total = token_counts.total()
    smoothed_total = total + 0.5 * (len(token_counts) + 1)
    counts_per_doc = (
        [token_counts[token] for token in tokenize(text)] for _, text in rows
    )
    return [
        (
            len(counts),
            len(counts) - counts.count(0),
            total,
            math.fsum(math.log10((count + 0.5) / smoothed_total) for count in counts),
        )
        for counts in counts_per_doc
    ]


class ReferencePPMModel:
    """Standard PPM with escape method C and exclusion, over lowercased text bytes plus an end-of-text marker."""

    def __init__(self, training_texts: Iterable[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram, count in Counter(
            ngram for text in training_texts for ngram in self.grams(text)
        ).items():
            for context_start in range(order + 1):
                self.followers[ngram[context_start:-1]][ngram[-1]] += count

    def grams(self, text: str | None) -> list[bytes]:
        return sliding_windows(
            b"\xff" * self.order + lowercase_ascii(text).encode() + b"\xfe",
            self.order + 1,
        )

    def chance(self, ngram: bytes) -> float:
        escape_probability, excluded = 1.0, set()
        for context_start in range(self.order + 1):
            counts = {
                byte: n
                for byte, n in self.followers[ngram[context_start:-1]].items()
                if byte not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if ngram[-1] in counts:
                return escape_probability * counts[ngram[-1]] / denominator
            escape_probability *= len(counts) / denominator if counts else 1
            excluded |= set(counts)
        return escape_probability / (256 - len(excluded))

    def log10_chance(self, text: str | None) -> float:
        return math.fsum(
            n * math.log10(self.chance(ngram))
            for ngram, n in Counter(self.grams(text)).items()
        )
