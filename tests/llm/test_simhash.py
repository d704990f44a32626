import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import bag, create_df
from tillroll.llm.simhash import (
    find_similar_pairs,
    near_duplicates,
    deduplicate_by_group,
)
from tillroll.llm.vantage_tree import VantageTree


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate random fingerprints, chains of variants 1-3 bit flips apart, and one dense hypercube (0-127)."""
    rng = random.Random(count)
    points = list(range(128))
    while len(points) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        points.append(
            rng.getrandbits(64) if rng.random() < 0.3 else points[-1] ^ flip_mask
        )
    return sorted(set(points))


def find_pairs_within_distance(
    points: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(points, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_vantage_tree_finds_all_neighbours(distance):
    points = generate_clustered_fingerprints(900)
    fingerprints = np.array(points, np.uint64)
    batches = VantageTree.grow(fingerprints, 4).neighbours(fingerprints, distance)
    pairs = [
        (a, b)
        for queries, neighbours in batches
        for a, b in zip(queries.tolist(), neighbours.tolist())
        if a < b
    ]
    assert sorted(pairs) == find_pairs_within_distance(points, distance)


def test_triangle_inequality_prunes_most_leaves():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 30_000, np.uint64)
    tree = VantageTree.grow(fingerprints, 32)
    num_comparisons = sum(
        len(queries) * len(tree.nodes[leaf])
        for leaf, queries in tree.reach(fingerprints, 2)
    )
    assert num_comparisons < 0.05 * len(fingerprints) ** 2


def test_routing_prunes_about_half_of_cross_shard_queries():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 30_000, np.uint64)
    tree = VantageTree.grow(fingerprints, 500)
    (_, local_fingerprints), (target_leaves, _) = tree.route(fingerprints, 2)
    assert sorted(local_fingerprints) == sorted(fingerprints)
    for leaf, queries in tree.reach(fingerprints, 2):
        assert (
            0.1
            < np.sum(target_leaves == leaf) / (len(queries) - len(tree.nodes[leaf]))
            < 0.9
        )


def test_pairs_across_shard_boundaries_are_found_once(spark):
    points = generate_clustered_fingerprints(1500)
    signed_points = np.array(points, np.uint64).view(np.int64).tolist()
    pairs = find_similar_pairs(
        create_df(spark, zip(signed_points), "fingerprint long"), shard_size=40
    ).collect()
    assert sorted(
        (a % 2**64, b % 2**64) for a, b in pairs
    ) == find_pairs_within_distance(points, 2)


def test_groups_transitive_near_duplicates_and_handles_edge_cases(spark):
    words = generate_text(1500, "base").split()
    rows = make_edge_case_rows(70_000)
    for i in range(40):
        words[37 * i] = "changed"
        rows.append((100 - i, " ".join(words)))
    rows += [
        (200, "ONE"),
        (201, "two  WORDS"),
        (202, "two\nwords"),
        (203, "É b c"),
        (204, "é b c"),
    ]
    docs_df = create_documents_df(spark, rows)
    expected = brute_force.find_near_duplicates(rows)
    groups_df = near_duplicates(docs_df, shard_size=8)
    assert bag(groups_df.select("doc_id", "fingerprint", "component_id")) == bag(
        expected
    )

    fingerprints = {doc_id: int(hex_digits, 16) for doc_id, hex_digits, _ in expected}
    distances = [
        (fingerprints[doc_id] ^ fingerprints[group_id]).bit_count()
        for doc_id, _, group_id in expected[12:52]
    ]
    assert max(distances) > 2

    deduplicated_df = deduplicate_by_group(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    # ID 9004 represents two groups because two different texts share it.
    assert bag(deduplicated_df.select("doc_id")) == bag(
        zip([*{group_id for _, _, group_id in expected}, 9004])
    )
