"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node a new pseudo-random priority, relabels it with the top-ranked node
it reaches within a partition, and drops the resulting self-loops. The graph shrinks by a constant
factor per iteration, so even long chains converge in a logarithmic number of iterations.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

# Edges are hash-partitioned on both endpoints, so a task gets about this many even with high-degree nodes.
EDGES_PER_TASK = 1_000_000


def find_linked_groups(
    df: DataFrame, member_col: str, link_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group string members that share a non-null link value, directly or transitively.

    Returns each member with group_id (the group's smallest member) and group_size. Members sharing a
    link value are connected to the smallest of them, so a common value costs only one edge per member.
    """
    member_links = materialize(df.select(member_col, link_col).distinct())
    hubs = (
        member_links.filter(isnotnull(link_col))
        .groupBy(link_col)
        .agg(F.min(member_col).alias("hub"), F.count("*").alias("members"))
        .filter(col("members") > 1)
    )
    edges = lookup(
        member_links.filter(isnotnull(link_col)), materialize(hubs), [link_col]
    ).select("hub", member_col)
    roots = connected_components(edges, edges_per_task)
    groups = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    member_groups = lookup(roots, materialize(groups), ["root"]).withColumnRenamed(
        "node", member_col
    )
    return (
        member_links.select(member_col)
        .distinct()
        .join(member_groups, member_col, "left")
        .select(
            member_col,
            coalesce("group_id", member_col).alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) rows for an edge list of two string columns. Connected nodes share a root.

    Nodes that have only self-loops are omitted.
    """
    roots = None
    for iteration in count():
        edges = materialize(_normalize_edges(edges))
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        mapping = materialize(_contract_edges(edges, num_partitions, iteration))
        roots = (
            mapping
            if roots is None
            else materialize(_relabel_nodes(roots, "root", mapping))
        )
        if num_partitions == 1:
            return roots
        edges = _relabel_nodes(
            materialize(_relabel_nodes(edges, "a", mapping)), "b", mapping
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b").filter(col("a") != col("b"))
    return endpoints.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    joined = lookup(df, mapping.toDF(node_col, "_moved"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("_moved", node_col)).select(*df.columns)


def _contract_edges(edges: DataFrame, num_partitions: int, iteration: int) -> DataFrame:
    """Map each node to the top-ranked node that it reaches within any single partition."""

    def priority(node_col: str) -> Column:
        return xxhash64(node_col, lit(iteration))

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = list(batches)
        if not buffered_batches:
            return
        a, b, rank_a, rank_b = pa.Table.from_batches(buffered_batches).columns
        rank_order = pc.sort_indices(pa.chunked_array(rank_a.chunks + rank_b.chunks))
        nodes = pa.chunked_array(a.chunks + b.chunks).take(rank_order).unique()
        a = pc.index_in(a, nodes).to_numpy()
        b = pc.index_in(b, nodes).to_numpy()
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    return (
        edges.repartition(num_partitions, "a", "b")
        .select("a", "b", priority("a").alias("rank_a"), priority("b").alias("rank_b"))
        .mapInArrow(find_local_roots, "node string, root string")
        .groupBy("node")
        .agg(F.min(struct(priority("root"), "root"))["root"].alias("root"))
    )
