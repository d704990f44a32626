"""Tests for the quality rules. The low-quality texts are synthetic."""

import math
import random
from fractions import Fraction

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, create_df
from tillroll.llm import binomial, quality

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 90), (3, 10), (10, 10), (35, 1000), (999, 1000)]
)
def test_binomial_cdf_matches_exact_value(events, trials):
    rate = Fraction(1, 20)
    expected = sum(
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(events + 1)
    )
    assert binomial.binomial_cdf(events, trials, 0.05) == pytest.approx(
        float(expected), rel=1e-9
    )


def test_upper_bounds_match_known_values():
    assert binomial.upper_confidence_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert binomial.upper_confidence_bound(5, 20, 0.025) == pytest.approx(
        0.49105, abs=1e-5
    )
    assert binomial.upper_confidence_bound(10**7, 10**9, 0.025) == pytest.approx(
        0.01 + 1.96 * (0.0099 / 10**9) ** 0.5
    )
    assert (
        binomial.upper_confidence_bound(0, 0, 0.05)
        == binomial.upper_confidence_bound(4, 4, 0.05)
        == 1
    )


def test_computes_counts_and_rule_failures_including_edge_cases(spark):
    clean_rows = [(doc_id, generate_text(80, doc_id), None) for doc_id in range(150)]
    low_quality_rows = [
        (200, generate_text(80, "a").replace(" ", " | "), None),
        (201, generate_text(80, "b").upper(), None),
    ]
    boundary_rows = [
        (202, low_quality_rows[0][1], "few labels"),
        (203, "a b c x a b c\n\n \n \na b c x a b c\r\na b c x a b c", None),
        (204, generate_text(49, "c"), None),
        (205, generate_text(50, "d"), None),
    ]
    rows = [
        *clean_rows,
        *low_quality_rows,
        *boundary_rows,
        *((*row, None) for row in make_edge_case_rows()),
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(150)),
        (0, 1),
        (1, 0),
        (200, 0),
        (202, 0),
        (None, 1),
        (205, None),
    ]
    result_df = quality.apply_rules(
        create_documents_df(spark, rows, "lang string"),
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
    )

    actual = result_df.collect()
    counts = [
        (
            r.doc_id,
            r.n_words,
            r.word_chars,
            r.n_symbols,
            r.n_dup_lines,
            r.n_repeat_words,
        )
        for r in actual
    ]
    assert bag(counts) == bag(
        (doc_id, *brute_force.compute_text_counts(text)) for doc_id, text, _ in rows
    )
    assert {row.doc_id for row in actual if row.base_failed} == {
        203,
        204,
        9001,
        9002,
        9003,
        None,
        -5,
        2**62,
    }
    first_failed_rules = {
        row.doc_id: row.broken_rules[0]
        for row in actual
        if not row.kept and not row.base_failed
    }
    assert first_failed_rules == {200: "symbols", 201: "capitals"}


def test_false_rejection_bound_holds_in_all_strata_when_bad_texts_favour_strict_thresholds(
    spark,
):
    """Good texts have 0 to 999 symbols in 2,000 words, so each threshold's true rejection rate is known."""
    rng = random.Random(1)
    num_strata = 40
    docs_per_stratum = 600
    rows, labels = [], []
    for doc_id in range(num_strata * docs_per_stratum):
        is_good = doc_id // num_strata % 2
        num_symbols = rng.randrange(1000) if is_good else rng.randrange(500, 1000)
        rows.append(
            (
                doc_id,
                doc_id,
                str(doc_id % num_strata),
                2000,
                10_000,
                num_symbols,
                0,
                0,
                1,
                0,
                0,
            )
        )
        labels.append((doc_id, is_good))
    count_columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals n_non_letters"
    schema = "doc_id long, text_key long, stratum string, " + ", ".join(
        f"{name} long" for name in count_columns.split()
    )
    calibrations = quality.calibrate(
        create_df(spark, rows, schema),
        create_df(spark, labels, LABELS_SCHEMA),
        0.25,
        0.05,
    ).collect()

    true_rates = [
        1 - (math.floor(2000 * 0.1 * row.leniency) + 1) / 1000 for row in calibrations
    ]
    assert (
        len(calibrations) == num_strata
        and 0.03 < min(true_rates)
        and max(true_rates) <= 0.25
    )
    for row in calibrations:
        assert row.rejection_bound == pytest.approx(
            binomial.upper_confidence_bound(row.good_rejected, 300, 0.05 / num_strata)
        )
