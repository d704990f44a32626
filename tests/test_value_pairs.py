"""Test dependency strengths against a brute-force reference and check their shuffle volume."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from tests.event_log import get_shuffle_read_counts
from tests.support import bag, create_df
from tillroll.operators.constraints import measure_dependency_strengths

COLUMNS = list("abcdef")


def compute_reference_strengths(rows: list[tuple]) -> list[tuple]:
    strengths = []
    for i, j in permutations(range(len(COLUMNS)), 2):
        value_counts = defaultdict(Counter)
        for row in rows:
            value_counts[row[i]][row[j]] += 1
        violations = [
            counts.total() - max(counts.values())
            for key, counts in value_counts.items()
            if key is not None
        ]
        strengths.append(
            (
                COLUMNS[i],
                COLUMNS[j],
                len(violations),
                sum(map(bool, violations)),
                sum(violations),
            )
        )
    return strengths


@pytest.mark.parametrize("rows_per_bucket", [7, 400, 10_000])
def test_strengths_are_independent_of_batch_and_bucket_size(
    spark, monkeypatch, rows_per_bucket
):
    monkeypatch.setattr(
        "tillroll.operators.value_pairs.ROWS_PER_BUCKET", rows_per_bucket
    )
    monkeypatch.setattr("tillroll.operators.value_pairs.BATCH_BYTES", 1)
    rng = random.Random(1)
    similar_values = [
        None,
        "",
        " ",
        "2.5",
        "2.50",
        "a",
        "A",
        "a\0",
        "\u00e9",
        "e\u0301",
    ]
    rows = [
        (
            str(n),
            str(max(0, rng.randrange(-100, 200))),
            None,
            rng.choice(similar_values),
            str(n // 3),
            rng.choice(similar_values[:3]),
        )
        for n in range(1800)
    ]
    rows += rows[:200]
    df = create_df(
        spark, rows, ", ".join(f"{name} string" for name in COLUMNS)
    ).repartition(3)
    assert bag(measure_dependency_strengths(df, COLUMNS)) == bag(
        compute_reference_strengths(rows)
    )


def test_value_pairs_are_not_shuffled_individually(spark, event_folder):
    df = spark.range(20_000).select(
        *(col("id").cast("string").alias(name) for name in COLUMNS)
    )
    read_counts = get_shuffle_read_counts(
        spark, event_folder, lambda: measure_dependency_strengths(df, COLUMNS).collect()
    )
    assert sum(map(sum, read_counts)) < 20_000
