"""Connected components by iterative graph contraction.

Each iteration merges every node into a nearby node and drops the resulting self-loops. The graph
shrinks geometrically, so a chain of n nodes takes about log n iterations and the first iteration
dominates the cost. Choosing neighbours by a reseeded hash makes this independent of how the nodes
are numbered (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from vaultloom.operators.frames import empty_frame, explode_rows
from vaultloom.operators.keys import allow_skew_join
from vaultloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to a representative of its `component`.

    Nodes with no edge to another node are excluded.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_choose_merge_targets(edges, seed=len(mappings)))
        edges = materialize(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)
    if not mappings:
        return empty_frame(
            edges.sparkSession, f"node {node_type}, component {node_type}"
        )
    # Compose the mappings in reverse, smallest first, so the full node list is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where("a != b").select(*endpoints).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour, or to that neighbour's target if its hash is lower.

    The second hop collapses a star graph of any size in a single iteration.
    """

    def hash_node(column: str) -> Column:
        return xxhash64(column, lit(seed))

    a, b = col("a"), col("b")
    one_hop = (
        edges.select(
            explode_rows([{"node": a, "neighbour": b}, {"node": b, "neighbour": a}])
        )
        .groupBy("node")
        .agg(min_by("neighbour", hash_node("neighbour")).alias("component"))
    )
    two_hop = _relabel(
        one_hop.withColumn("second", col("component")), "second", one_hop
    )
    lower_hash_target = when(
        hash_node("second") < hash_node("component"), col("second")
    )
    return two_hop.select(
        "node", coalesce(lower_hash_target, "component").alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unmatched nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = df.join(allow_skew_join(lookup), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
