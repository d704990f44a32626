"""Corpus pipeline stages. Each takes a Spark session, a documents DataFrame and the data directory.

Every stage but the last preserves the input columns, regardless of their names. Empty input produces
empty output. Each stage documents how it handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from tillroll.llm import bpe, language, simhash
from tillroll.llm.contamination import measure_contamination
from tillroll.llm.documents import repartition_for_arrow, exclude_documents
from tillroll.llm.inputs import read_table, load_word_vocabulary
from tillroll.llm.positional_index import build_index
from tillroll.llm.repeats import deduplicate_substrings
from tillroll.sources.scratch import scratch_location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification models trained on the input's own labels.

    Texts that are null or contain no letters are dropped. Rows without a lang are still classified, and
    duplicate rows are kept or dropped together. If no row has a lang, there is no training data and all
    texts containing a letter are kept.
    """
    repartitioned = repartition_for_arrow(docs)
    return exclude_documents(
        docs,
        language.identify(repartitioned, language.fit(repartitioned)).filter(
            "rejected"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per SimHash near-duplicate group, choosing the smallest doc_id.

    Null and blank texts form one group, and null ids sort last.
    """
    return simhash.deduplicate_by_group(
        docs, simhash.near_duplicates(repartition_for_arrow(docs))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and recompute n_chars.

    Documents whose entire text is removed are dropped. Null texts, empty texts and duplicate rows are kept.
    """
    deduplicated = deduplicate_substrings(repartition_for_arrow(docs))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in `data_dir`.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    index = build_index(repartition_for_arrow(docs), scratch_location(spark, "index"))
    return exclude_documents(
        docs,
        measure_contamination(index, read_table(spark, data_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's doc_id, n_tokens, ids and the SHA-256 of the decoded text. Null text yields no ids."""
    encoded = bpe.encode(
        repartition_for_arrow(docs), load_word_vocabulary(), and_decode=True
    )
    return encoded.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )
