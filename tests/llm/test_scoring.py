import pytest

from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import create_df
from tillroll.llm import ppm, unigrams, unit_costs

NULL_ID_SENTINEL = -1
TRAINING_ROWS = [(doc_id, generate_text(150, doc_id)) for doc_id in range(40)] + [
    (None, None),
    (50, "A a é É"),
]


@pytest.fixture(scope="module")
def matcher(spark):
    return ppm.train(create_documents_df(spark, TRAINING_ROWS))


@pytest.mark.parametrize("common_units", [0, 300])
def test_scores_match_reference_regardless_of_common_unit_count(
    spark, matcher, common_units
):
    rows = [
        *TRAINING_ROWS[:3],
        (60, generate_text(150, 60)),
        (61, generate_text(150, 61, "south")),
        *make_edge_case_rows(20_000),
    ]
    training_texts = [text for _, text in TRAINING_ROWS]
    unigram_model, total_tokens = unigrams.train(
        create_documents_df(spark, TRAINING_ROWS)
    )
    scored_df = unit_costs.score(
        create_documents_df(spark, rows),
        {"words": unigram_model, "bytes": matcher},
        common_units,
    )

    reference_model = brute_force.ReferencePPMModel(training_texts, ppm.ORDER)
    expected = [
        (
            NULL_ID_SENTINEL if doc_id is None else doc_id,
            *baseline,
            reference_model.log10_chance(text),
        )
        for (doc_id, text), baseline in zip(
            rows, brute_force.compute_unigram_scores(rows, training_texts)
        )
    ]
    actual = sorted(
        (
            NULL_ID_SENTINEL if doc_id is None else doc_id,
            n_tokens,
            n_known,
            total_tokens,
            baseline,
            ppm_score.log10_chance,
        )
        for doc_id, (n_tokens, n_known, baseline), ppm_score in scored_df.collect()
    )
    assert actual == [pytest.approx(row, rel=1e-9) for row in sorted(expected)]
    scores = {row[0]: row[-1] for row in actual}
    assert scores[61] < 2 * scores[60]


def test_byte_probabilities_sum_to_one(spark, matcher):
    contexts = [
        int.from_bytes(context)
        for context in (b"ther", b"qqer", b"qqqq", ppm.START * 4)
    ]
    ngrams_df = create_df(
        spark,
        [(context << 8 | byte,) for context in contexts for byte in range(256)],
        "unit long",
    )
    probs_df = matcher.price(ngrams_df).selectExpr(
        "unit >> 8 as context", "pow(10, log10_chance) as chance"
    )
    assert [
        total for _, total in probs_df.groupBy("context").sum("chance").collect()
    ] == pytest.approx([1] * 4)


def test_untrained_model_assigns_uniform_byte_probabilities(spark):
    model = ppm.train(create_documents_df(spark, []), order=2)
    (row,) = unit_costs.score(
        create_documents_df(spark, [(1, "ab")]), {"bytes": model}
    ).collect()
    assert (row.bytes.n_units, row.bytes.n_known, 10**row.bytes.log10_chance) == (
        3,
        0,
        pytest.approx(256**-3),
    )
