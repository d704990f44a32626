"""Tests for the corpus queries on realistic and empty tables."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import write_corpus
from tests.support import bag
from tillroll.llm import queries
from tillroll.llm.inputs import WORD_VOCABULARY, read_table

LEADING_COLUMNS = {
    queries.archived_pages: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    ),
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.near_duplicate_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.document_licences: "doc_id bigint, digest string, licence string, notices array<string>",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.predicted_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.benchmark_overlap: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    queries.text_likelihoods: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(spark, corpus_dir) -> list[tuple]:
    return sorted(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, empty_corpus_dir, query
):
    result_df = query(spark, empty_corpus_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])
    assert result_df.collect() == []


def test_archived_pages(spark, corpus_dir, tmp_path):
    pages = read_table(spark, corpus_dir, "pages").collect()
    pages += [
        (-1, None, pages[0].html),
        (900, "u", pages[0].html),
        (901, "u", None),
        (902, "u", ""),
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    max_page_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_page_ids[payload] == page_id
            else ("revisit", max_page_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    result_df = queries.archived_pages(
        spark, write_corpus(spark, tmp_path, pages=pages)
    )
    assert bag(row[:5] for row in result_df.collect()) == bag(expected)


def test_near_duplicate_groups(spark, corpus_dir, texts):
    assert bag(queries.near_duplicate_groups(spark, corpus_dir)) == bag(
        brute_force.find_near_duplicates(texts)
    )


def test_repeated_passages(spark, corpus_dir, texts):
    assert bag(queries.repeated_passages(spark, corpus_dir)) == bag(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force.remove_repeated_spans(
            texts
        )
    )


def test_document_licences(spark, corpus_dir, texts):
    ids_with_notices = {
        doc_id
        for doc_id, text in texts
        if "licen" in text.lower() or "rights reserved" in text
    }
    actual = queries.document_licences(spark, corpus_dir).collect()
    assert (
        len(actual) == len(texts)
        and {row.doc_id for row in actual if row.notices} == ids_with_notices
    )


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    labelled_df = queries.quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    counts = bag(labelled_df.filter("not base_failed").select("quality", "kept"))
    assert (
        counts[1, False] <= 0.01 * counts[1, True]
        and counts[0, False] > counts[0, True]
    )


def test_predicted_languages_of_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    predictions = (
        queries.predicted_languages(spark, sample_dir).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.97
    )
    assert np.mean([row.rejected for row in predictions]) < 0.02


def test_benchmark_overlap(spark, corpus_dir, texts):
    expected = brute_force.compute_contamination(
        texts, read_table(spark, corpus_dir, "benchmark").collect()
    )
    assert any(contaminated for *_, contaminated in expected)
    assert bag(queries.benchmark_overlap(spark, corpus_dir)) == bag(
        (*counts, len(items), sha256(",".join(items).encode()), contaminated)
        for *counts, items, contaminated in expected
    )


def test_text_likelihoods(spark, corpus_dir, texts):
    training_texts = [text for doc_id, text in texts if assign_fold(doc_id, 5) != 1]
    reference_model = brute_force.ReferencePPMModel(training_texts, 4)
    expected = [
        pytest.approx(
            (
                doc_id,
                assign_fold(doc_id, 5) == 1,
                *baseline,
                reference_model.log10_chance(text),
            ),
            rel=1e-9,
        )
        for (doc_id, text), baseline in zip(
            texts, brute_force.compute_unigram_scores(texts, training_texts)
        )
    ]
    assert [
        row[:7] for row in sorted(queries.text_likelihoods(spark, corpus_dir).collect())
    ] == expected


def test_token_digests(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    )
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts
    }
    assert bag(queries.token_digests(spark, corpus_dir)) == bag(
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(tokenizer.decode(ids, False).encode()),
        )
        for doc_id, ids in token_ids_by_doc.items()
    )
