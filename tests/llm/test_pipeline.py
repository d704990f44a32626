"""Tests for the corpus pipeline on synthetic documents, with one injected case per stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import bag
from tillroll.llm.inputs import read_table
from tillroll.sources.scratch import materialize

QUESTION = generate_text(30, "question")
PASSAGE = generate_text(70, "passage")
OWN_WORDS = generate_text(80, "own") + "!"
CLEAN_DOCS = [(doc_id, generate_text(100, doc_id)) for doc_id in range(60)]
INJECTED_DOCS = [
    (100, "совсем другой язык " * 20),
    (101, CLEAN_DOCS[0][1].upper()),
    (102, f"{generate_text(80, 102)} {PASSAGE}"),
    (103, OWN_WORDS + PASSAGE),
    (104, f"{generate_text(80, 104)} {QUESTION}"),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list:
    """Return the input DataFrame followed by the output of each stage."""
    docs = [*CLEAN_DOCS, *INJECTED_DOCS, *make_edge_case_rows(20_000)]
    rows = [
        (
            doc_id,
            text,
            "north" if (doc_id, text) in CLEAN_DOCS else None,
            None,
            text and len(text) or None,
        )
        for doc_id, text in docs
    ]
    input_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        benchmark=[(1, QUESTION)],
    )
    stage_dfs = [with_conflicting_columns(read_table(spark, input_dir, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))
    return stage_dfs


def test_each_stage_drops_only_expected_documents(results):
    ids_by_stage = [bag(df.select("doc_id")) for df in results]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [
        bag(zip([100, 9001, 9002, 9003, None, -5])),
        bag(zip([101, 9004, None])),
        bag([]),
        bag(zip([104])),
        bag([]),
    ]


def test_keeps_duplicate_passage_only_in_first_document(results):
    before, after = (bag(df.select("doc_id", "text", "n_chars")) for df in results[2:4])
    assert list(after - before) == [(103, OWN_WORDS, len(OWN_WORDS))]


def test_preserves_schema_until_tokenization(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert all(0 < 4 * row.n_tokens == len(row.ids) for row in results[-1].collect())


def test_empty_corpus_produces_no_tokens(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
