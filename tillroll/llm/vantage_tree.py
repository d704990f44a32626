"""A vantage-point tree over 64-bit fingerprints under Hamming distance (Yianilos, SODA 1993)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

# Number of candidate vantage points evaluated per node.
_VANTAGE_CANDIDATES = 3

# Parallel arrays of leaf ids and the points assigned to them.
Placements = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VantageTree:
    """A tree stored as a flat list of nodes, with the root at index 0.

    An internal node is (vantage, radius, child): points within the radius of the vantage point are under
    node `child`, and the rest under `child + 1`. A leaf is the array of its points.
    """

    nodes: list[tuple[np.uint64, int, int] | np.ndarray]

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> Self:
        """Split unsigned fingerprints by distance until each leaf has at most `leaf_size` distinct points."""
        nodes = [np.unique(points)]
        for node_id, node_points in enumerate(nodes):
            if len(node_points) > leaf_size:
                vantage, radius = _find_balanced_split(node_points)
                is_inside = np.bitwise_count(node_points ^ vantage) <= radius
                nodes[node_id] = (vantage, radius, len(nodes))
                nodes += [node_points[is_inside], node_points[~is_inside]]
        return cls(nodes)

    def reach(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf id with the queries that may be within `max_distance` of a point in its region.

        By the triangle inequality, such a point's distance to a vantage point differs from the query's
        by at most `max_distance`. At distance 0, each query reaches exactly one leaf.
        """
        stack = [(0, queries)]
        while stack:
            node_id, node_queries = stack.pop()
            if not len(node_queries):
                continue
            if isinstance(self.nodes[node_id], np.ndarray):
                yield node_id, node_queries
                continue
            vantage, radius, child = self.nodes[node_id]
            distances = np.bitwise_count(node_queries ^ vantage).astype(np.int16)
            stack.append((child, node_queries[distances <= radius + max_distance]))
            stack.append((child + 1, node_queries[distances > radius - max_distance]))

    def route(
        self, points: np.ndarray, max_distance: int
    ) -> tuple[Placements, Placements]:
        """Return each point's home leaf and the other leaves it must probe so every close pair is compared once.

        Two close points reach each other's leaves, so only one needs to be replicated. The parity of the two
        leaf ids decides which, roughly halving the number of probes per leaf.
        """
        home_leaves, home_points = self._placements(points, 0)
        targets, probes = self._placements(points, max_distance)
        order = np.argsort(home_points)
        sources = home_leaves[order[np.searchsorted(home_points[order], probes)]]
        should_probe = np.where(
            (sources + targets) % 2, sources < targets, sources > targets
        )
        return (home_leaves, home_points), (targets[should_probe], probes[should_probe])

    def _placements(self, points: np.ndarray, max_distance: int) -> Placements:
        leaf_ids, point_groups = zip(*self.reach(points, max_distance))
        return np.repeat(
            leaf_ids, [len(group) for group in point_groups]
        ), np.concatenate(point_groups)

    def neighbours(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, tree point) pairs within `max_distance` as parallel arrays, one leaf at a time."""
        for leaf_id, leaf_queries in self.reach(queries, max_distance):
            points = self.nodes[leaf_id]
            query_indices, point_indices = np.nonzero(
                np.bitwise_count(leaf_queries[:, None] ^ points) <= max_distance
            )
            yield leaf_queries[query_indices], points[point_indices]


def _find_balanced_split(points: np.ndarray) -> tuple[np.uint64, int]:
    """Return the vantage point and radius of the most balanced candidate split. Neither side is empty."""
    splits = []
    for vantage in points[:: max(1, len(points) // _VANTAGE_CANDIDATES)][
        :_VANTAGE_CANDIDATES
    ]:
        inside_counts = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage)))[:-1]
        imbalance = np.abs(2 * inside_counts - len(points))
        splits.append((imbalance.min(), vantage, int(imbalance.argmin())))
    return min(splits)[1:]
