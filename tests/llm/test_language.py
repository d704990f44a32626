"""Tests for language identification, using three synthetic languages generated from syllables."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.brute_force import sliding_windows
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tillroll.llm import language
from tillroll.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, NGrams


def make_labelled_rows(start_id: int, count: int) -> list[tuple]:
    langs = list(SYLLABLES)
    return [
        (n, generate_text(5 + n % 90, n, langs[n % 3]), langs[n % 3])
        for n in range(start_id, start_id + count)
    ]


@pytest.fixture(scope="module")
def models(spark):
    unusable_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, generate_text(50, 2), None),
    ]
    return language.fit(
        create_documents_df(
            spark, make_labelled_rows(0, 900) + unusable_rows, "lang string"
        ),
        sample_chars=20_000,
    )


def compute_reference_probability(counts: Counter, ngram: str) -> float:
    """Compute the interpolated Kneser-Ney probability from its recursive definition."""
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = compute_reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_vectorized_model_matches_reference_probabilities():
    training_texts = [generate_text(80, 1), "", generate_text(30, 2, "west")]
    text = generate_text(12, 3) + " ñ👩"
    counts = Counter(
        ngram
        for training_text in training_texts
        for ngram in sliding_windows("^^" + training_text, 3)
    )
    bits = CharacterModel.estimate(NGrams.of(training_texts, 3)).bits(
        NGrams.of([text], 3)
    )
    assert bits == pytest.approx(
        [
            -math.log2(compute_reference_probability(counts, ngram))
            for ngram in sliding_windows("^^" + text, 3)
        ]
    )


@pytest.mark.parametrize("context", ["the", "qhe", "qqq"])
def test_character_probabilities_sum_to_one(context):
    model = CharacterModel.estimate(NGrams.of([generate_text(300, 1)], 4))
    known_chars = set(generate_text(300, 1))
    *seen_probs, unseen_prob = np.exp2(
        -model.bits(NGrams.of([context + char for char in (*known_chars, "?")], 4))
    )[3::4]
    assert sum(seen_probs) + unseen_prob * (
        ALPHABET_SIZE - len(known_chars)
    ) == pytest.approx(1)


def test_identifies_held_out_texts_with_low_rejection_rate(spark, models):
    rows = make_labelled_rows(1000, 600)
    mislabelled_rows = [(doc_id, text, "west") for doc_id, text, _ in rows]
    predictions = sorted(
        language.identify(
            create_documents_df(spark, mislabelled_rows, "lang string"), models
        ).collect()
    )
    assert list(models.models) == sorted(SYLLABLES)
    assert [row.lang_pred for row in predictions] == [lang for *_, lang in rows]
    assert all(0.9 < row.score <= 1 for row in predictions)
    assert sum(row.rejected for row in predictions) <= 0.01 * len(predictions)


def test_rejects_unknown_languages_and_letterless_texts_and_preserves_edge_case_rows(
    spark, models
):
    rows = [
        (1, "совсем другой язык " * 9),
        (2, "zxq vkw pfb " * 20),
        (3, "12 + 3 = 15"),
        *make_edge_case_rows(),
    ]
    predictions = language.identify(create_documents_df(spark, rows), models).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    letterless_ids = {3, 9001, 9002, 9003, None}
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == letterless_ids
    assert {row.doc_id for row in predictions if row.rejected} == letterless_ids | {
        1,
        2,
        -5,
    }
    assert {row.lang_pred for row in predictions if row.doc_id in (9004, 9005)} == {
        "north"
    }


def test_breaks_ties_by_language_name(spark):
    docs_df = create_documents_df(
        spark, [(1, "same text", "b"), (2, "same text", "a")], "lang string"
    )
    predictions = language.identify(docs_df, language.fit(docs_df)).collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions] == [
        ("a", 0.5, False)
    ] * 2


def test_without_labels_predicts_undetermined_and_rejects_only_letterless_texts(spark):
    docs_df = create_documents_df(
        spark, [(1, "some text", None), (2, "123", None)], "lang string"
    )
    predictions = sorted(language.identify(docs_df, language.fit(docs_df)).collect())
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions] == [
        ("und", 0, False),
        ("und", 0, True),
    ]
