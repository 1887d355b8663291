"""Distributed connected components, implemented using only joins and aggregations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from keelmark.frames import Materialize, with_columns
from keelmark.operators.skew import salted_join

# Merging into the smallest neighbour converges immediately on stars and cliques, but slowly on an ordered chain.
_ORDERED_PASSES = 3


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label from ``label_mapping``, leaving unmapped nodes unchanged."""
    joined = salted_join(df, label_mapping.toDF(column, "new_label"), [column], "left")
    return with_columns(joined, **{column: f"coalesce(new_label, {column})"}).select(
        df.columns
    )


def _select_parents(edges: DataFrame, iteration: int) -> DataFrame:
    """Select the parent each node merges into. Each hash seed is used for two passes so that stars fully contract."""
    min_by_hash = (
        f"min_by(neighbour, struct(xxhash64({iteration // 2}, neighbour), neighbour))"
    )
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    return adjacency.groupBy("node").agg(
        expr("min(neighbour)" if iteration < _ORDERED_PASSES else min_by_hash).alias(
            "component"
        )
    )


def connected_components(edges: DataFrame, materialize: Materialize) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with the smallest node in its ``component``.

    Triggers Spark jobs and reads ``edges`` more than once. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each pass merges every node into the minimum of itself and its neighbours, ordered by hash
    after the initial passes. The graph then shrinks by a constant factor regardless of topology, so even a
    long chain takes O(log n) passes. High-degree nodes are reduced with a map-side minimum, so their edges are
    never collected in one task. ``materialize`` truncates the lineage between passes.
    """
    parent_mappings = []
    for iteration in count():
        parents = materialize(_select_parents(edges, iteration))
        parent_mappings.append(parents)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", parents), "b", parents
        ).filter("a <> b")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        if edges.isEmpty():
            break
    labels = parent_mappings.pop()
    while parent_mappings:
        if len(parent_mappings) == _ORDERED_PASSES:
            min_nodes = labels.groupBy("component").agg(F.min("node"))
            labels = materialize(_relabel_nodes(labels, "component", min_nodes))
        labels = materialize(_relabel_nodes(parent_mappings.pop(), "component", labels))
    return labels
