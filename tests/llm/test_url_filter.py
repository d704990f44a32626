"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import bag, create_df
from tillroll.llm import boosting, url_filter
from tillroll.llm.queries import URL_RULES
from tillroll.llm.url_filter import ALLOW, BLOCK, Rule

PAGES_SCHEMA = "page_id long, url string"
SMALL_ENSEMBLE_PARAMS = boosting.BoostingParams(trees=3, depth=2)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://example.org?to=/es/": ("example.org", "", None, None),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, None),
        "x://É.com/de/\n?u=http://b.org/": ("É.com", "/de/\n", "com/de/", BLOCK),
        "http://a.com#/de/": ("a.com", "", None, None),
        "http://tie.net/": ("tie.net", "/", "net/", BLOCK),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rules = [*URL_RULES, Rule(ALLOW, "net"), Rule(BLOCK, "net")]
    result_df = url_filter.apply_rules(
        with_conflicting_columns(create_df(spark, enumerate(expected), PAGES_SCHEMA)),
        rules,
    )
    assert [row[2:] for row in sorted(result_df.collect())] == list(expected.values())


def test_single_tree_takes_newton_step_at_best_split(spark):
    train_df = create_df(
        spark,
        [(float(n % 4), 7.0, n % 4 == 3) for n in range(80)],
        "x double, flat double, y boolean",
    )
    prior, tree = boosting.train(
        train_df, ["flat", "x"], "y", boosting.BoostingParams(trees=1, learning_rate=1)
    ).trees
    prob = 21 / 82
    newton_steps = [
        -60 * prob / (60 * prob * (1 - prob) + 1),
        20 * (1 - prob) / (20 * prob * (1 - prob) + 1),
    ]
    assert (tree.feature, tree.cut, [leaf.weight for leaf in tree.children]) == (
        "x",
        2,
        pytest.approx(newton_steps),
    )
    assert not prior.children and not any(leaf.children for leaf in tree.children)


def test_boosting_learns_feature_interaction(spark):
    grid_df = spark.range(400).selectExpr(
        "double(id % 10) as a", "double(id div 10 % 10) as b"
    )
    train_df = grid_df.withColumn("y", (col("a") > 2) != (col("b") > 6))
    model = boosting.train(train_df, ["a", "b"], "y", SMALL_ENSEMBLE_PARAMS)
    assert train_df.filter((model.probability() > 0.5) != col("y")).count() == 0


def test_classifies_held_out_urls_and_edge_cases(spark):
    rng = random.Random(1)

    def generate_url(is_spam: bool) -> str:
        if not is_spam:
            return f"https://{rng.choice(['news', 'wiki', 'shop'])}.example/{'/'.join(rng.sample('abcdef', 2))}"
        if rng.random() < 0.5:
            return f"https://shop.invalid/{'/'.join(rng.sample('abcdef', 2))}"
        return f"http://{rng.getrandbits(48):x}-win.example/go?id={rng.getrandbits(30)}&a=1&b=2"

    train_rows = [
        (generate_url(n % 3 == 0), ALLOW if n % 3 else BLOCK) for n in range(600)
    ] + [(None, ALLOW), ("x", None)]
    model = url_filter.train(
        create_df(spark, train_rows, "url string, verdict string"),
        SMALL_ENSEMBLE_PARAMS,
    )
    held_out_rows = [
        (page_id, generate_url(page_id % 2 == 1)) for page_id in range(200)
    ]
    edge_case_rows = [
        (None, None),
        (None, ""),
        (500, "http://shop.invalid/ok/" + "é" * 100_000),
    ] * 2
    pages_df = with_conflicting_columns(
        create_df(spark, held_out_rows + edge_case_rows, PAGES_SCHEMA)
    )
    result_df = url_filter.filter_urls(
        pages_df, [Rule(ALLOW, "invalid", "/ok/")], model
    )

    actual = result_df.select("page_id", "rule", "verdict").collect()
    expected = [
        (page_id, None, BLOCK if page_id % 2 else ALLOW) for page_id in range(200)
    ]
    assert bag(row for row in actual if row.page_id is not None) == bag(
        expected + [(500, "invalid/ok/", ALLOW)] * 2
    )
    assert [row.verdict in (ALLOW, BLOCK) for row in actual if row.page_id is None] == [
        True
    ] * 4


def test_allows_urls_when_training_set_is_empty(spark):
    model = url_filter.train(create_df(spark, [], "url string, verdict string"))
    result_df = url_filter.filter_urls(
        create_df(spark, [(1, "http://a.example/")], PAGES_SCHEMA), [], model
    )
    assert result_df.collect() == [(1, "a.example", "/", None, ALLOW, 0.5)]
