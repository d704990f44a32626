"""Licence detection by hashing canonicalized text, using Spark SQL expressions and a single join.

Canonicalization follows the SPDX matching guidelines. It ignores case, punctuation, whitespace, list
markers, copyright lines and spelling variants. Any other change in wording produces a different digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from tillroll.llm.documents import doc_id, text_key
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

# Maps variant spellings of word stems to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

_LINE_START = r"\n[^\p{L}\p{N}\n©(]*+"
# Require a symbol, year or placeholder after "Copyright", since line-wrapped clauses can also start with it.
_COPYRIGHT_LINE = r"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*+\d{4})[^\n]*+"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-h]|[ivx]{2,4}|i)[.)](?=[ \t])"
# The ASCII range is listed first only as a fast path.
_NON_ALPHANUMERIC = r"[^a-z\n\p{L}\p{N}]++"


def canonicalize_lines(text: Column) -> Column:
    """Canonicalize each line of a text, keeping newline separators. Null is treated as empty."""
    lines = concat(
        lit("\n"), replace(lower(coalesce(text, lit(""))), lit("\r"), lit("\n"))
    )
    normalized = regexp_replace(
        lines, f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", "\n"
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return regexp_replace(normalized, _NON_ALPHANUMERIC, "")


def _joined(lines: Column) -> Column:
    """Concatenate canonical lines, then normalize "copyright owner", which may span a line break."""
    return replace(
        replace(lines, lit("\n")), lit("copyrightowner"), lit("copyrightholder")
    )


def build_digest_table(catalogue: DataFrame) -> DataFrame:
    """Materialize a (digest, licence) lookup table from (licence, text) rows, breaking ties by licence name.

    A row with no text may instead supply a precomputed `digest`, as reported by `scan` for that text.
    """
    precomputed = col("digest") if "digest" in catalogue.columns else lit(None)
    canonical_df = catalogue.select(
        "licence",
        precomputed.alias("given"),
        _joined(canonicalize_lines(col("text"))).alias("form"),
    )
    digest = when(col("form") != "", sha2("form", 256)).otherwise(col("given"))
    valid_df = canonical_df.select(digest.alias("digest"), "licence").dropna()
    return materialize(
        valid_df.groupBy("digest").agg(F.min("licence").alias("licence"))
    )


def scan(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each full text, and each of its lines, against the catalogue's digests.

    Returns doc_id, text_key, digest (SHA-256 of the canonical text), licence (the full-text match, or
    null) and notices (the sorted licences matched by individual lines).

    Null text is treated as empty and matches no licence. Texts are hashed in full, whatever their length.
    Rows with the same ID and text are deduplicated, even if the ID is null. Other columns are ignored.
    """
    lines = col("lines")
    candidates = array_prepend(array_remove(split(lines, "\n"), ""), _joined(lines))
    digests_df = (
        docs.select(
            doc_id(), text_key(), canonicalize_lines(col("text")).alias("lines")
        )
        .select("doc_id", "text_key", posexplode(candidates).alias("place", "form"))
        .select(
            "doc_id",
            "text_key",
            (col("place") == 0).alias("entire"),
            sha2("form", 256).alias("digest"),
        )
    )
    is_full_text = col("entire")
    joined_df = lookup(
        digests_df, build_digest_table(catalogue), ["digest"], "left"
    ).filter(is_full_text | isnotnull("licence"))
    return joined_df.groupBy("doc_id", "text_key").agg(
        F.max(when(is_full_text, col("digest"))).alias("digest"),
        F.max(when(is_full_text, col("licence"))).alias("licence"),
        sort_array(collect_set(when(~is_full_text, col("licence")))).alias("notices"),
    )
