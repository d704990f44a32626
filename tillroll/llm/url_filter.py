"""Allow or block URLs using explicit rules, falling back to boosted trees on lexical URL features.

Implemented entirely with Spark SQL expressions, aggregations and joins.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillroll.llm import boosting
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Maps each suffix kind to the URL component it is extracted from and its regex.
_SUFFIXES = {
    "top_level": ("host", r"\.([^.]*)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*\.[^.]*)\z"),
    "extension": ("path", r"\.([A-Za-z0-9]{1,8})\z"),
}
# Pseudo-count that smooths each suffix's block rate toward the overall rate, so rare suffixes don't leak labels.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, applied when the URL's path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble, plus a table of labelled and blocked URL counts for each suffix kind."""

    trees: boosting.Ensemble
    suffixes: Mapping[str, DataFrame]
    block_rate: float


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's page_id, url, host and path, with the longest matching rule and its verdict, or null.

    The host follows the first `://` and is ASCII-lowercased. If the URL is null or has no `://`, host and
    path are empty. Ties on rule length go to the longer host, then to the blocking rule.
    """
    host, path = col("host"), col("path")
    match = when(lit(False), lit(None).cast("struct<rule string, verdict string>"))
    for rule in sorted(
        rules,
        key=lambda rule: (-len(str(rule)), -len(rule.host), rule.verdict != BLOCK),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        match = match.when(
            is_match,
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
    with_match = _parse_urls(pages.select("page_id", "url")).withColumn(
        "fitting", match
    )
    return with_match.select("page_id", "url", "host", "path", "fitting.*")


def train(
    labelled: DataFrame, params: boosting.BoostingParams = boosting.BoostingParams()
) -> UrlModel:
    """Train a model on all (url, verdict) rows with a non-null verdict."""
    labels = labelled.select("url", (col("verdict") == BLOCK).alias("blocked")).filter(
        isnotnull("blocked")
    )
    examples = materialize(_with_lexical_features(labels))
    block_rate = examples.agg(avg(col("blocked").cast("int"))).first()[0] or 0.0
    suffix_counts = {
        kind: materialize(
            examples.groupBy(kind).agg(
                count("*").alias("urls"), count_if("blocked").alias("blocks")
            )
        )
        for kind in _SUFFIXES
    }
    features = [
        *_lexical_features(),
        *(f"{kind}_{stat}" for kind in _SUFFIXES for stat in ("urls", "block_rate")),
    ]
    train_df = _with_suffix_statistics(examples, suffix_counts, block_rate)
    return UrlModel(
        boosting.train(train_df, features, "blocked", params), suffix_counts, block_rate
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return each row's page_id, host, path, rule, verdict and block_probability. See `apply_rules` for matching.

    A URL with no matching rule is blocked if its predicted probability exceeds `block_threshold`, so a model
    trained without labels allows it. A null URL is treated as empty, and URLs are never truncated. Rows
    with null or duplicate ids are classified independently, and other columns are ignored.
    """
    urls = materialize(
        _with_lexical_features(apply_rules(pages, rules)).drop("url", "query")
    )
    scored = _with_suffix_statistics(urls, model.suffixes, model.block_rate).withColumn(
        "block_probability", model.trees.probability()
    )
    predicted_verdict = when(
        col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce("verdict", predicted_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "block_probability"
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns(
        {"url": url, "host": lowercase_host, "path": path, "query": query}
    )


def _with_lexical_features(df: DataFrame) -> DataFrame:
    suffixes = {
        kind: lower(regexp_extract(part, pattern, 1))
        for kind, (part, pattern) in _SUFFIXES.items()
    }
    features = {
        name: value.cast("double") for name, value in _lexical_features().items()
    }
    return _parse_urls(df).withColumns(suffixes).withColumns(features)


def _lexical_features() -> dict[str, Column]:
    def count_matches(part: str, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    def digit_ratio(part: str) -> Column:
        return count_matches(part, "[0-9]") / greatest(length(part), lit(1))

    return {
        **{
            f"{part}_length": length(part)
            for part in ("url", "host", "path", "query", "top_level")
        },
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "escapes": count_matches("url", "%"),
        "parameters": count_matches("query", "[^&;]+"),
        "url_digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "url_entropy": _entropy(col("url")),
        "host_entropy": _entropy(col("host")),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a text's characters, in bits."""

    def frequency(character: Column) -> Column:
        return 1 - length(replace(text, character)) / length(text)

    characters = array_remove(array_distinct(split(text, "")), "")
    return aggregate(
        transform(characters, frequency), lit(0.0), lambda acc, p: acc - p * log2(p)
    )


def _with_suffix_statistics(
    df: DataFrame, suffix_counts: Mapping[str, DataFrame], block_rate: float
) -> DataFrame:
    url_count = coalesce("urls", lit(0.0))
    block_count = coalesce("blocks", lit(0.0))
    smoothed_rate = (block_count + _PRIOR_URLS * block_rate) / (url_count + _PRIOR_URLS)
    for kind, counts in suffix_counts.items():
        joined = lookup(df, counts, [kind], "left")
        df = joined.withColumns(
            {f"{kind}_urls": url_count, f"{kind}_block_rate": smoothed_rate}
        ).drop("urls", "blocks")
    return df
