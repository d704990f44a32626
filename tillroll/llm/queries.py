"""Queries that run each corpus operator on a full table in a data directory. Large outputs are hashed."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    log2,
    octet_length,
    sha2,
    size,
)

from tillroll.llm import (
    bpe,
    language,
    licence_catalogue,
    licences,
    ppm,
    quality,
    simhash,
    unigrams,
    unit_costs,
    url_filter,
    warc,
)
from tillroll.llm.contamination import measure_contamination
from tillroll.llm.documents import repartition_for_arrow
from tillroll.llm.inputs import read_table, load_word_vocabulary
from tillroll.llm.positional_index import build_index
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.url_filter import ALLOW, BLOCK, Rule
from tillroll.sources.scratch import scratch_location

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and assemble one nested capture per page."""

    def get_page_id(metadata_col: str) -> Column:
        return get(metadata_col, 0)["fields"]["page-id"].cast("long")

    archive_dir = scratch_location(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return warc.assemble_captures(
        warc.read_records(spark, archive_dir, payloads=False)
    ).select(
        get_page_id("metadata").alias("page_id"),
        coalesce("original.payload_bytes", "capture.payload_bytes").alias(
            "payload_bytes"
        ),
        coalesce("original.payload_digest", "capture.payload_digest").alias(
            "payload_digest"
        ),
        "capture.record_type",
        get_page_id("original.metadata").alias("refers_to"),
        "capture.target_uri",
        col("request.http_line").alias("request_line"),
        col("capture.http_line").alias("status_line"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Rule matches provide training labels for the rest."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.filter_urls(
        pages, URL_RULES, url_filter.train(url_filter.apply_rules(pages, URL_RULES))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest doc_id in its near-duplicate group."""
    return simhash.near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint", "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's spans of 50+ bytes found in an earlier document, and hash the remaining text."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match, if any, and the licences declared in its lines."""
    docs = read_table(spark, data_dir, "documents")
    return licences.scan(docs, licence_catalogue.load_built_in(spark)).drop("text_key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the rules calibrated for its language."""
    results = quality.apply_rules(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4, fold=2)
    predictions = language.identify(docs, language.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "bits_per_char", "rejected"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and flag contaminated documents."""
    index = build_index(
        _read_documents(spark, data_dir), scratch_location(spark, "index")
    )
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a unigram baseline."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=5, fold=1)
    train_docs = docs.filter(~held_out)
    unigram_model, train_tokens = unigrams.train(train_docs)
    return unit_costs.score(
        docs, {"words": unigram_model, "bytes": ppm.train(train_docs)}
    ).select(
        "doc_id",
        held_out,
        col("words.n_units").alias("n_tokens"),
        "words.n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("words.log10_chance").alias("base_score"),
        col("bytes.log10_chance").alias("score"),
        (-log2(lit(10)) * col("bytes.log10_chance") / col("bytes.n_units")).alias(
            "bits_per_byte"
        ),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return bpe.encode(
        _read_documents(spark, data_dir), load_word_vocabulary(), and_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_arrow(read_table(spark, data_dir, "documents"))


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold. Documents with a null id belong to no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )
