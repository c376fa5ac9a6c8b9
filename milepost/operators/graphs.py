"""Distributed connected components for large, high-diameter graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from milepost.operators.joins import salted_join
from milepost.operators.skew import find_hot_keys
from milepost.sources.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_with_metrics,
)


def with_component_totals(
    nodes: DataFrame, edges: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Add to each row of ``nodes`` the ``aggregates`` over its connected component.

    ``nodes`` has the unique key ``node``. ``edges`` has ``node`` and ``neighbour`` and is
    treated as undirected. An isolated node forms its own component.
    """
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled, metrics = materialize_with_metrics(
        labelled.withColumn("component", coalesce("component", "node")), "components"
    )
    totals = labelled.groupBy("component").agg(*aggregates)
    hot_keys = find_hot_keys(labelled, ["component"], metrics["rows"])
    return salted_join(labelled, totals, ["component"], hot_keys=hot_keys).drop(
        "component"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges``, using a member as component id.

    Each iteration merges every node into the neighbour with the smallest hash, so the graph
    shrinks by a constant factor and even a long chain needs only a logarithmic number of
    iterations (randomised contraction: Boegeholz, Brand and Todor, ICDE 2020).
    """
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    symmetric_edges = edges.select(
        inline(array(struct("node", "neighbour"), reverse_edge))
    )
    checkpoint = RollingCheckpoint()
    graph, metrics = checkpoint.advance(symmetric_edges, "graph")

    iterations = []
    while metrics["rows"]:
        hot_keys = find_hot_keys(graph, ["node"], metrics["rows"])
        merges = materialize(_choose_merges(graph, seed=len(iterations)), "merges")
        iterations.append((merges, hot_keys))
        for _ in ("node", "neighbour"):
            relabelled = salted_join(graph, merges, ["node"], hot_keys=hot_keys)
            graph = relabelled.selectExpr("neighbour AS node", "component AS neighbour")
        graph, metrics = checkpoint.advance(
            graph.filter("node != neighbour").distinct(), "graph"
        )

    components = graph.selectExpr("node", "neighbour AS component")
    for merges, hot_keys in reversed(iterations):
        final_labels = components.selectExpr("node AS component", "component AS final")
        resolved = salted_join(
            merges, final_labels, ["component"], "left", hot_keys=hot_keys
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _choose_merges(graph: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    merge_target = least(F.min(hash_sort_key("neighbour")), hash_sort_key("node"))
    return graph.groupBy("node").agg(merge_target["node"].alias("component"))
