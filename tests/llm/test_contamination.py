import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, create_df
from tillroll.llm.contamination import measure_contamination
from tillroll.llm.positional_index import build_index, open_index, search

ITEMS_SCHEMA = "item_id long, text string"


def test_detects_benchmark_overlap_and_handles_edge_cases(spark, tmp_path):
    question_terms = [f"q{i}" for i in range(20)]
    items = [
        (9, " ".join(question_terms)),
        (10, " ".join(question_terms[5:18]).upper()),
        (10, " ".join(question_terms[5:18])),
        (11, "ONE!"),
        (12, None),
        (13, "?!"),
        (None, "nameless item"),
        (14, generate_text(200_000, "long")[-200:]),
    ]
    rows = [
        (1, ", ".join(question_terms)),
        (2, " ".join(question_terms[:12])),
        (3, " ".join(question_terms[12:])),
        (4, "-".join(question_terms[:13]) + " x" * 247),
        (5, "_".join(question_terms[:13]) + " x" * 248),
        (6, "a nameless item"),
        (6, "a nameless item"),
        (None, "one"),
        *make_edge_case_rows(),
    ]
    index = build_index(
        create_documents_df(spark, rows), str(tmp_path / "index"), segment_bytes=2000
    )
    actual = (
        measure_contamination(
            index, with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA))
        )
        .drop("text_key")
        .collect()
    )
    assert bag(actual) == bag(brute_force.compute_contamination(rows, items))
    assert {row.doc_id for row in actual if row.contaminated} == {1, 4, 6, None, 2**62}
    assert [row["items"] for row in actual if row.doc_id == 1] == [["10", "9"]]


def find_earliest_match_end(
    terms: list[str], phrase: list[str], start: int
) -> int | None:
    remaining_terms = list(phrase)
    for position in range(start, len(terms)):
        if terms[position] == remaining_terms[0] and not (
            remaining_terms := remaining_terms[1:]
        ):
            return position + 1
    return None


@pytest.mark.parametrize("slop", [0, 3])
def test_multi_pass_phrase_and_proximity_search_on_persisted_index(
    spark, tmp_path, slop
):
    rng = random.Random(slop)

    def make_random_text(max_terms: int) -> str:
        return " ".join(
            rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(1, max_terms))
        )

    rows = [(i, make_random_text(30)) for i in range(60)]
    items = [(i, make_random_text(5)) for i in range(25)]
    expected = [
        (doc_id, str(item_id), start, end)
        for doc_id, terms in ((doc_id, text.split()) for doc_id, text in rows)
        for item_id, phrase in ((item_id, text.split()) for item_id, text in items)
        for start, term in enumerate(terms)
        if term == phrase[0]
        and (end := find_earliest_match_end(terms, phrase, start))
        and end - start <= len(phrase) + slop
    ]
    build_index(
        create_documents_df(spark, rows), str(tmp_path / "index"), segment_bytes=300
    )
    matches_df = search(
        open_index(spark, str(tmp_path / "index")),
        create_df(spark, items, ITEMS_SCHEMA),
        slop=slop,
        block_bytes=80,
    )
    assert bag(matches_df.drop("text_key")) == bag(expected)
