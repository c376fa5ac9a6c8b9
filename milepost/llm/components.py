"""Connected components for graphs made mostly of dense clusters, such as near-duplicate graphs.

An edge connects a ``node`` to a smaller ``parent``. Both are longs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from milepost.llm.workers import map_batches
from milepost.operators.joins import salted_join
from milepost.operators.skew import find_hot_keys
from milepost.sources.scratch import RollingCheckpoint

EDGE_SCHEMA = "node bigint, parent bigint"

_CHUNK_ROWS = 50_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return an edge from every non-root node to its root, the smallest node in its component.

    Each iteration partitions the edges by node, contracts them locally into star graphs, and
    points every node at its grandparent (pointer jumping), halving the depth. These steps preserve
    the components and reduce the edge count or the sum of the endpoints until only stars remain.
    """
    checkpoint = RollingCheckpoint()
    prev_metrics = None
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        endpoint_sum = F.sum(col("node").cast("decimal(20)") + col("parent"))
        stars_df = map_batches(partitioned_df, _to_stars, EDGE_SCHEMA)
        stars_df, metrics = checkpoint.advance(stars_df, "stars", weight=endpoint_sum)
        if metrics == prev_metrics or not metrics["rows"]:
            return stars_df
        prev_metrics = metrics

        grandparents = stars_df.toDF("parent", "grandparent").groupBy("parent")
        grandparents = grandparents.agg(F.min("grandparent").alias("grandparent"))
        hot_keys = find_hot_keys(stars_df, ["parent"], metrics["rows"])
        edges_df = salted_join(stars_df, grandparents, ["parent"], "left", hot_keys)
        edges_df = edges_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def iter_group_aligned_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Rechunk int64 batches sorted by their first column, keeping equal keys in the same chunk."""
    buffer = None
    for batch in batches:
        columns = np.stack([column.to_numpy() for column in batch.columns])
        buffer = (
            columns if buffer is None else np.concatenate([buffer, columns], axis=1)
        )
        if (
            buffer.size
            and (last_group_start := np.searchsorted(buffer[0], buffer[0, -1]))
            >= _CHUNK_ROWS
        ):
            yield buffer[:, :last_group_start]
            buffer = buffer[:, last_group_start:]
    if buffer is not None:
        yield buffer


class UnionFind:
    """Union-find over array indices. Indices with equal values refer to the same node."""

    def __init__(self, values: np.ndarray):
        self._nodes, self._node_at = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        root_pairs = self._roots[self._node_at[np.stack([left, right])]]
        while (root_pairs := root_pairs[:, root_pairs[0] != root_pairs[1]]).size:
            np.minimum.at(self._roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents
            root_pairs = self._roots[root_pairs]

    def stars(self) -> pa.RecordBatch:
        """Return exactly one edge per non-root node, pointing to the smallest node in its set."""
        is_non_root = self._roots != np.arange(len(self._roots))
        return pa.record_batch(
            {
                "node": self._nodes[is_non_root],
                "parent": self._nodes[self._roots[is_non_root]],
            }
        )


def _to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in iter_group_aligned_chunks(batches):
        union_find = UnionFind(edges.reshape(-1))
        union_find.unite(*np.arange(edges.size).reshape(2, -1))
        yield union_find.stars()
