"""Byte-pair encoding and decoding with a vocabulary file from the tokenizers library.

Merges are applied by `bpe_merges`. Only the file's normaliser, pre-tokenizer and decoder are run by that
library, since their results depend on its own Unicode tables. No shuffle is needed. Each task splits text
into space-delimited runs and encodes each distinct run once for as long as it stays in a bounded cache.

Token IDs are stored in the format that trainers read: packed little-endian unsigned 32-bit integers.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, filterfalse, pairwise
from pathlib import Path
from struct import pack
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from tillroll.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    sum_segments,
    rebatch_by_text_size,
)
from tillroll.llm.bpe_merges import MergeTable
from tillroll.llm.documents import doc_id, to_utf8_bytes

_CACHED_BYTES = 3 << 20
_PLAIN_RUN = re.compile(rb"[ \n][!-~]+")
_RUNS_PER_CALL = 256
_NEVER_MATCH = re.compile(b"(?!)")
# Synthetic text that covers every kind of run boundary.
_PROBE_TEXT = "It's 12 34,  a.\nB \n\nc ! ?\n. é ́x 's\t y".encode()
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _build_whitespace_prefix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can start UTF-8 whitespace (highest code point U+3000)."""
    prefixes = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x3001))):
        prefixes[tuple(space.encode()[:2])] = True
    return prefixes


_WHITESPACE_PREFIX_TABLE = _build_whitespace_prefix_table()


@dataclass(frozen=True)
class Vocabulary:
    """The JSON definition of a BPE tokenizer. Its truncation and padding settings are ignored."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer file on the driver. Raises ValueError if it is not a plain BPE tokenizer."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        token_options = _UNSUPPORTED_TOKEN_OPTIONS + (
            ("normalized",) if config["normalizer"] else ()
        )
        unsupported = [
            *({config["model"].get("type", "BPE")} - {"BPE"}),
            *(name for name in _UNSUPPORTED_OPTIONS if config["model"].get(name)),
            *(
                name
                for name in token_options
                if any(token[name] for token in config["added_tokens"])
            ),
            *([] if config["pre_tokenizer"] else ["no pre_tokenizer"]),
        ]
        if unsupported:
            raise ValueError(
                f"{path} is not a plain BPE tokenizer: {', '.join(unsupported)}"
            )
        return cls(definition)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Tokenize each row's full text and return doc_id, n_tokens and ids. No special tokens are added.

    `and_decode` adds the output column of `decode` in the same pass. A special token that appears in the
    text gets its own ID. Null or empty text produces no IDs. Rows with a null or duplicate doc_id are
    encoded independently, and other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        config = json.loads(vocabulary.definition)
        encode_texts = _build_encoder(config)
        decode_ids = _build_decoder(config)
        for batch in rebatch_by_text_size(batches):
            ids = encode_texts(batch["text"])
            n_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
            output = pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
            )
            yield (
                output.append_column("decoded", decode_ids(ids))
                if and_decode
                else output
            )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if and_decode else ""
    )
    return docs.select(doc_id(), to_utf8_bytes()).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's doc_id and decoded text, including special tokens.

    A null `ids` value is treated as empty, and unknown IDs are skipped.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = _build_decoder(json.loads(vocabulary.definition))
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": decode_ids(batch["text"])}
            )

    df = encoded.select(doc_id(), coalesce("ids", lit(b"")).alias("text"))
    return df.mapInArrow(decode_batches, "doc_id long, decoded string")


def _text_steps(config: dict) -> Tokenizer:
    """Build the tokenizer with an empty model, to access its normaliser, pre-tokenizer and decoder."""
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    return Tokenizer.from_str(
        json.dumps({**config, "model": empty_model, "added_tokens": []})
    )


def _build_word_encoder(model: dict) -> Callable[[list[str]], pa.Array]:
    """Build a function that encodes a batch of words as packed IDs, skipping out-of-vocabulary characters."""
    vocab = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = MergeTable(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    )

    def encode_words(words: list[str]) -> pa.Array:
        lengths = np.fromiter(map(len, words), np.int64)
        code_points, inverse = np.unique(
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4"),
            return_inverse=True,
        )
        inner_ids, final_ids = (
            np.array(
                [vocab.get(chr(point) + end, -1) for point in code_points], np.int64
            )
            for end in ("", word_suffix)
        )
        symbols = inner_ids[inverse]
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = final_ids[inverse[last_indices]]
        in_vocab = symbols >= 0
        tokens, counts = merges.apply(
            symbols[in_vocab], sum_segments(in_vocab, lengths).astype(np.int64)
        )
        return to_binary_array(tokens.astype("<u4").tobytes(), 4 * counts)

    return encode_words


def _split_into_runs(
    texts: pa.Array, added_regex: re.Pattern[bytes], at_spaces: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into runs. Return the runs and each text's offset into them, followed by the total run count.

    Each added token is a separate run. With `at_spaces`, a run also starts at each space or line feed that
    is followed by something other than whitespace or an added token.
    """
    data, offsets = flatten_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    if at_spaces:
        seps = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        is_start[seps] = ~_WHITESPACE_PREFIX_TABLE[
            data.take(seps + 1, mode="clip"), data.take(seps + 2, mode="clip")
        ]
    raw, boundaries = data.tobytes(), offsets.tolist()
    for text_span in pairwise(offsets.tolist()):
        for token in added_regex.finditer(raw, *text_span):
            is_start[token.start() : token.end()] = False
            boundaries += token.span()
    is_start[np.array(boundaries) - 1] = False
    is_start[boundaries] = True
    run_offsets = np.flatnonzero(is_start)
    return to_binary_array(raw, np.diff(run_offsets)), np.searchsorted(
        run_offsets, offsets
    )


def _build_encoder(config: dict) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes a batch of UTF-8 texts as packed IDs.

    Only the distinct runs in a batch are converted to Python objects.
    """
    tokenizer, encode_words = _text_steps(config), _build_word_encoder(config["model"])
    added_ids = {
        token["content"].encode(): pack("<I", token["id"])
        for token in config["added_tokens"]
    }
    longest_first = b"|".join(map(re.escape, sorted(added_ids, key=len, reverse=True)))
    added_regex = re.compile(longest_first) if added_ids else _NEVER_MATCH
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str

    def pre_tokenize(run: bytes) -> list[str]:
        return [word for word, _ in split(normalise(run.decode(errors="replace")))]

    # Don't split at spaces if the pre-tokenizer's words can span whitespace.
    probe_runs, _ = _split_into_runs(
        pa.array([_PROBE_TEXT]), _NEVER_MATCH, at_spaces=True
    )
    at_spaces = [
        word for run in probe_runs.to_pylist() for word in pre_tokenize(run)
    ] == pre_tokenize(_PROBE_TEXT)

    def pre_tokenize_each(runs: list[bytes]) -> tuple[list[str], list[int]]:
        """Pre-tokenize each run separately, and return all words with the word count per run."""
        words = list(map(pre_tokenize, runs))
        return list(chain.from_iterable(words)), list(map(len, words))

    def pre_tokenize_batch(runs: list[bytes]) -> tuple[list[str], list[int]]:
        """Pre-tokenize plain runs in one call, falling back to per-run calls if normalising moves a separator."""
        text = normalise(b"".join(runs).decode())
        lengths = np.fromiter(map(len, runs), np.int64)
        if list(map(len, text.replace("\n", " ").split(" "))) != [
            0,
            *(lengths - 1).tolist(),
        ]:
            return pre_tokenize_each(runs)
        word_spans = split(text)
        bounds = np.searchsorted(
            [span[0] for _, span in word_spans], lengths_to_offsets(lengths)
        )
        return [word for word, _ in word_spans], np.diff(bounds).tolist()

    def encode_runs(runs: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Return a (run, packed IDs) pair for each run."""
        is_plain = (_PLAIN_RUN if at_spaces else _NEVER_MATCH).fullmatch
        plain_runs = list(filter(is_plain, runs))
        other_runs = list(filterfalse(is_plain, runs))
        words, counts = pre_tokenize_each(other_runs)
        for start in range(0, len(plain_runs), _RUNS_PER_CALL):
            batch_words, batch_counts = pre_tokenize_batch(
                plain_runs[start : start + _RUNS_PER_CALL]
            )
            words += batch_words
            counts += batch_counts
        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        word_ids = encode_words(_to_list(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        return zip(
            other_runs + plain_runs,
            _to_list(_joined(word_ids, lengths_to_offsets(counts))),
        )

    cache, cached_bytes = dict(added_ids), 0

    def encode_texts(texts: pa.Array) -> pa.Array:
        nonlocal cache, cached_bytes
        if cached_bytes > _CACHED_BYTES:
            cache, cached_bytes = dict(added_ids), 0
        runs, bounds = _split_into_runs(texts, added_regex, at_spaces)
        dict_encoded = runs.dictionary_encode()
        distinct_runs = _to_list(dict_encoded.dictionary)
        cache_misses = list(filterfalse(cache.__contains__, distinct_runs))
        cache.update(encode_runs(cache_misses))
        cached_bytes += sum(map(len, cache_misses))
        return _joined(
            pa.array(list(map(cache.get, distinct_runs)), pa.binary()).take(
                dict_encoded.indices
            ),
            bounds,
        )

    return encode_texts


def _to_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _joined(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the parts between each pair of consecutive bounds into one byte string."""
    data, offsets = flatten_bytes(parts)
    return to_binary_array(data, np.diff(offsets[bounds]))


def _build_decoder(config: dict) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    # The last entry is a null sentinel for all out-of-range IDs.
    token_table = pa.array(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
    )
    decoder = _text_steps(config).decoder

    def decode_ids(ids: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(ids)
        tokens = token_table.take(np.minimum(data.view("<u4"), len(token_table) - 1))
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        token_lists = pa.ListArray.from_arrays(
            valid_offsets[bounds // 4], tokens.drop_null()
        )
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())

    return decode_ids
