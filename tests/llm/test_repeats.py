import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import bag
from tillroll.llm.repeats import SortConfig, remove_repeats, deduplicate_substrings
from tillroll.llm.suffix_sort import group_equal_suffixes


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9]), max_size=40).map(b"".join),
    st.integers(2, 30),
)
def test_suffix_sort_returns_exactly_the_repeated_windows_in_order(text, depth):
    offsets_by_window = defaultdict(list)
    for start, window in enumerate(brute_force.sliding_windows(text, depth)):
        offsets_by_window[window].append(start)
    offsets, group_ids = group_equal_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text) - depth + 1), depth
    )
    actual = [
        sorted(offsets[group_ids == group_id]) for group_id in np.unique(group_ids)
    ]
    assert actual == [
        starts for _, starts in sorted(offsets_by_window.items()) if len(starts) > 1
    ]


def test_remove_repeats_handles_shared_passages_duplicates_and_edge_cases(spark):
    passage = generate_text(40, "passage")
    rows = [
        (1, f"{passage[:50]}|{passage[100:149]}|"),
        (2, f"{generate_text(20, 2)} {passage} {passage}"),
        (3, f"<{passage[100:149]}>"),
        (4, passage),
        (5, "x" * 30),
        (6, "x" * 300),
        (7, "x" * 51),
        *make_edge_case_rows(),
        (9006, generate_text(200_000, "long")[-5000:]),
    ]
    actual = remove_repeats(create_documents_df(spark, rows)).collect()
    assert bag(actual) == bag(brute_force.remove_repeated_spans(rows))
    spans = {row.doc_id: [tuple(span) for span in row.spans] for row in actual}
    assert [spans[doc_id] for doc_id in (1, 3, 4, 6, 7)] == [
        [],
        [],
        [(0, len(passage))],
        [],
        [(0, 51)],
    ]


def test_skewed_buckets_and_multiple_shuffles_do_not_change_results(spark):
    rng = random.Random(1)
    line = generate_text(12, "line")
    rows = [
        (doc_id, f"{generate_text(6, doc_id)}{line}{generate_text(6, -doc_id)}")
        for doc_id in range(1, 120)
    ]
    rows += [(doc_id, line * 2) for doc_id in range(200, 300)]
    rows += [(doc_id, "".join(rng.choices("ab", k=150))) for doc_id in range(400, 420)]
    rng.shuffle(rows)
    result_df = remove_repeats(
        create_documents_df(spark, rows).repartition(12),
        16,
        SortConfig(bucket_suffixes=500, fan_out=8),
    )
    assert bag(result_df) == bag(brute_force.remove_repeated_spans(rows, 16))


def test_waves_match_shuffle_count_and_cover_each_bucket_once():
    config = SortConfig(fan_out=8)
    assert [len(config.waves(num_buckets)) for num_buckets in (1, 8, 9, 64, 65)] == [
        1,
        1,
        2,
        2,
        3,
    ]
    assert [bucket for wave in config.waves(65) for bucket in wave] == list(range(65))


def test_deduplicate_substrings_preserves_columns_and_utf8_boundaries(spark):
    # The repeated span starts at the second byte of "é" and "©", and ends at the first byte of "é" and "è".
    docs_df = create_documents_df(
        spark,
        [(1, "é12345678é"), (2, "a©12345678èz"), (3, "12345678"), (4, None), (5, "")],
    )
    deduplicated_df = deduplicate_substrings(docs_df, depth=8)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df.select("doc_id", "text")) == bag(
        [(1, "é12345678é"), (2, "az"), (4, None), (5, "")]
    )
