"""Gradient-boosted trees for binary classification, trained and scored using only DataFrame operations.

Features are discretised into quantile bins, and rows with identical bins are pre-aggregated once. Each tree
level then needs one aggregation of the logistic loss's gradient and Hessian by node, feature and bin
(Chen and Guestrin, KDD 2016). Only these sums are collected. A model is scored as a CASE expression.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    percentile_approx,
    posexplode,
)

from tillroll.sources.scratch import materialize

# Training scans the pre-aggregated rows many times, so they are coalesced to avoid unnecessary tasks.
_CELLS_PER_TASK = 50_000


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 10
    depth: int = 3
    bins: int = 16
    learning_rate: float = 0.5
    # L2 regularisation: added to a leaf's Hessian sum to shrink the weights of small leaves towards 0.
    ridge: float = 1.0
    # The gain that a split must exceed, where gain is twice the loss reduction.
    min_gain: float = 4.0


@dataclass
class Node:
    """A tree node: either a weighted leaf, or a split that sends rows with `feature` > `cut` to the right."""

    weight: float
    feature: str | None = None
    cut: float = 0.0
    children: tuple["Node", ...] = ()

    def sql(self, leaf_values: Mapping[int, int] | None = None) -> str:
        """Build a SQL expression for a row's leaf weight, or for `leaf_values[id(leaf)]` if provided."""
        if not self.children:
            return (
                f"{self.weight!r}D"
                if leaf_values is None
                else str(leaf_values.get(id(self), "NULL"))
            )
        left, right = (child.sql(leaf_values) for child in self.children)
        return (
            f"CASE WHEN `{self.feature}` > {self.cut!r}D THEN {right} ELSE {left} END"
        )


@dataclass(frozen=True)
class Ensemble:
    """Trees whose leaf weights sum to log odds. A null feature is treated as below every split threshold."""

    trees: Sequence[Node]

    def probability(self) -> Column:
        return expr(
            f"1 / (1 + exp(-({' + '.join(tree.sql() for tree in self.trees)})))"
        )


def train(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> Ensemble:
    """Fit on all rows whose boolean `label` is not null. With no labelled rows, the model predicts 0.5."""
    df = df.filter(isnotnull(label))
    quantiles = [i / params.bins for i in range(1, params.bins + 1)]
    summary = df.agg(
        count_if(label),
        count("*"),
        *(percentile_approx(name, quantiles) for name in features),
    ).first()
    n_positive, n_total, *feature_edges = summary
    binned = [
        _bin_edge(name, sorted(set(edges or [0.0])))
        for name, edges in zip(features, feature_edges)
    ]
    bin_counts = materialize(
        df.groupBy(binned).agg(count_if(label).alias("_yes"), count("*").alias("_rows"))
    )
    bin_counts = bin_counts.coalesce(bin_counts.count() // _CELLS_PER_TASK + 1)

    trees = [Node(math.log((n_positive + 1) / (n_total - n_positive + 1)))]
    for _ in range(params.trees):
        tree = _grow_tree(bin_counts, features, Ensemble(trees), params)
        if not tree.children:
            break
        trees.append(tree)
    return Ensemble(trees)


def _bin_edge(feature: str, edges: list[float]) -> Column:
    """Map a value to its bin's upper edge, which lies on the same side of every split threshold."""
    cases = "".join(
        f" WHEN `{feature}` > {float(lower)!r}D THEN {float(upper)!r}D"
        for lower, upper in zip(edges[-2::-1], edges[::-1])
    )
    lowest = f"{float(edges[0])!r}D"
    return expr(f"CASE{cases} ELSE {lowest} END" if cases else lowest).alias(feature)


def _grow_tree(
    bin_counts: DataFrame,
    features: Sequence[str],
    ensemble: Ensemble,
    params: BoostingParams,
) -> Node:
    probability = col("_chance")
    gradient = F.sum(col("_rows") * probability - col("_yes"))
    hessian = F.sum(col("_rows") * probability * (1 - probability))
    scored = bin_counts.withColumn("_chance", ensemble.probability())
    root = Node(0.0)
    leaves = [root]
    for _ in range(params.depth):
        leaf = expr(
            root.sql({id(node): leaf_index for leaf_index, node in enumerate(leaves)})
        ).alias("leaf")
        values = scored.select(
            leaf, "_chance", "_rows", "_yes", array(*features).alias("values")
        )
        bins = values.filter(isnotnull("leaf")).select(
            "*", posexplode("values").alias("feature", "edge")
        )
        histograms = defaultdict(lambda: defaultdict(list))
        sums = bins.groupBy("leaf", "feature", "edge").agg(gradient, hessian)
        for leaf_index, feature_index, *bin_stats in sorted(sums.collect()):
            histograms[leaf_index][features[feature_index]].append(bin_stats)
        for leaf_index, histogram in histograms.items():
            _split_leaf(leaves[leaf_index], histogram, params)
        leaves = [child for node in leaves for child in node.children]
        if not leaves:
            break
    return root


def _split_leaf(
    node: Node, histogram: Mapping[str, list[list[float]]], params: BoostingParams
) -> None:
    """Split a leaf at its best threshold if the gain exceeds `min_gain`.

    `histogram` maps each feature to its (edge, gradient, Hessian) rows.
    """
    best_gain = params.min_gain
    for feature, bins in histogram.items():
        edges, gradients, hessians = zip(*bins)
        gradient, hessian = sum(gradients), sum(hessians)
        for edge, left_gradient, left_hessian in zip(
            edges[:-1], accumulate(gradients), accumulate(hessians)
        ):
            child_stats = [
                (left_gradient, left_hessian),
                (gradient - left_gradient, hessian - left_hessian),
            ]
            raw_gain = sum(
                g * g / (h + params.ridge) for g, h in child_stats
            ) - gradient**2 / (hessian + params.ridge)
            # Round the gain so that it doesn't depend on floating-point summation order across tasks.
            gain = float(f"{raw_gain:.9g}")
            if gain > best_gain:
                best_gain, node.feature, node.cut = gain, feature, edge
                node.children = tuple(
                    Node(-params.learning_rate * g / (h + params.ridge))
                    for g, h in child_stats
                )
