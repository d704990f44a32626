import json
import os
import random
from itertools import chain, pairwise, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import bag, create_df
from tillroll.llm import bpe, bpe_merges

TEXT_FRAGMENTS = [
    *"aZ9 \n\t'.é\u0301\u00a0\u2028\x85\x1c\x00İΣß中👍①",
    *(
        "  ",
        " \n",
        "'S",
        "'ll",
        "the",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference_tokenizer(path: Path, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(path))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (
            doc_id,
            len(encoding.ids),
            np.array(encoding.ids, "<u4").tobytes(),
            tokenizer.decode(encoding.ids, False),
        )
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


def apply_reference_merges(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged in merges:
        for index, pair in enumerate(pairwise(word)):
            if pair == (left, right):
                return apply_reference_merges(
                    [*word[:index], merged, *word[index + 2 :]], merges
                )
    return word


@pytest.mark.parametrize(
    "short_word", [0, 10, 100], ids=["heap", "both", "rank arrays"]
)
@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=8), st.integers())
def test_merges_by_lowest_rank_then_leftmost_pair(short_word, words, seed):
    rng = random.Random(seed)
    merges = [
        (*pair, rng.randrange(6))
        for pair in rng.sample(list(product(range(6), repeat=2)), 20)
    ]
    symbols = np.fromiter(chain(*words), np.int64)
    lengths = np.fromiter(map(len, words), np.int64)
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(bpe_merges, "SHORT_WORD", short_word)
        tokens, counts = bpe_merges.MergeTable(merges).apply(symbols, lengths)
    expected = [apply_reference_merges(word, merges) for word in words]
    assert (tokens.tolist(), counts.tolist()) == (
        list(chain(*expected)),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=doc_id % 25)))
        for doc_id in range(3000)
    ]
    rows += [
        *make_edge_case_rows(),
        (9006, "".join(rng.choices("thea", k=100_000))),
        (9007, "=" * 50_001),
    ]
    vocabulary = bpe.Vocabulary.from_file(get_vocabulary_path(name))
    encoded_df = bpe.encode(
        create_documents_df(spark, rows), vocabulary, and_decode=True
    )
    assert bag(encoded_df) == bag(
        encode_with_reference_tokenizer(get_vocabulary_path(name), rows)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unseen_words_are_pre_tokenized_in_batches(name, monkeypatch):
    tokenizer_config = json.loads(get_vocabulary_path(name).read_text())
    text_steps = bpe._text_steps(tokenizer_config)
    pre_tokenizer_spy = Mock(wraps=text_steps.pre_tokenizer)
    monkeypatch.setattr(
        bpe,
        "_text_steps",
        lambda _: Mock(
            normalizer=text_steps.normalizer, pre_tokenizer=pre_tokenizer_spy
        ),
    )
    rng = random.Random(1)
    text = "".join(
        rng.choice(" \n") + "".join(rng.choices("theS's.!19", k=rng.randint(1, 9)))
        for _ in range(5000)
    )
    token_ids = bpe._build_encoder(tokenizer_config)(pa.array([text.encode()]))
    assert token_ids.to_pylist() == [
        encode_with_reference_tokenizer(get_vocabulary_path(name), [(1, text)])[0][2]
    ]
    assert pre_tokenizer_spy.pre_tokenize_str.call_count < 100


def test_byte_level_ids_decode_to_original_text(spark):
    rows = make_edge_case_rows(1000)
    vocabulary = bpe.Vocabulary.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    edge_case_ids_df = create_df(
        spark,
        [(1, None), (2, np.array([64, 2**32 - 1, 65], "<u4").tobytes())],
        "doc_id long, ids binary",
    )
    encoded_df = (
        bpe.encode(create_documents_df(spark, rows), vocabulary)
        .drop("n_tokens")
        .union(edge_case_ids_df)
    )
    expected = [*((doc_id, text or "") for doc_id, text in rows), (1, ""), (2, "ab")]
    assert bag(bpe.decode(with_conflicting_columns(encoded_df), vocabulary)) == bag(
        expected
    )


def test_falls_back_to_whole_texts_when_splitting_on_whitespace_is_unsafe(
    spark, tmp_path
):
    tokenizer_config = json.loads(get_vocabulary_path("byte_bpe_50k.json").read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "spaced.json"
    rows = [(1, "one\ntwo three")]
    path.write_text(json.dumps(tokenizer_config))
    encoded_df = bpe.encode(
        create_documents_df(spark, rows),
        bpe.Vocabulary.from_file(path),
        and_decode=True,
    )
    assert bag(encoded_df) == bag(encode_with_reference_tokenizer(path, rows))


def test_rejects_unsupported_tokenizer_config(tmp_path):
    tokenizer_config = json.loads(get_vocabulary_path("word_bpe_49k.json").read_text())
    tokenizer_config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Vocabulary.from_file(tmp_path / "random.json")
