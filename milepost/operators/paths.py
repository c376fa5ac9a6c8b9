"""Shortest paths over a grid of map cells.

A road is thousands of cells long, and relaxing one edge per Spark job would take as many jobs.
Instead, the grid is partitioned into square tiles, and each iteration runs Dijkstra's algorithm
within every tile whose boundary costs have changed. A tile's size is bounded by its geometry,
regardless of how much data the edges were derived from.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, struct

from milepost.frames import create_literal_df
from milepost.sources.scratch import RollingCheckpoint, materialize

CELL = ("cell_lat", "cell_lon")

_COST_SCHEMA = "cell_lat int, cell_lon int, cost double, pending boolean"
_TILE = ("tile_lat", "tile_lon")

# Pickle the tile search by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shortest_path_costs(
    edges: DataFrame, target: tuple[int, int], tile_cells: int = 64
) -> DataFrame:
    """Return ``(cell_lat, cell_lon, cost)`` for ``target`` and every cell that can reach it.

    Each edge goes from ``(from_lat, from_lon)`` to the adjacent cell ``(cell_lat, cell_lon)``.
    Edges must be unique and have a non-negative ``cost``.
    """

    def group_by_tile(df: DataFrame):
        tile_cols = {
            tile: floor(col(axis) / tile_cells) for tile, axis in zip(_TILE, CELL)
        }
        return df.withColumns(tile_cols).groupBy(*_TILE)

    def search(tile: tuple, tile_edges: pa.Table, tile_costs: pa.Table) -> pa.Table:
        return _search_tile(
            tuple(t.as_py() for t in tile), tile_cells, tile_edges, tile_costs
        )

    edges = materialize(edges, "moves")
    checkpoint = RollingCheckpoint()
    costs = create_literal_df(edges.sparkSession, _COST_SCHEMA, (*target, 0.0, True))
    while True:
        candidates = (
            group_by_tile(edges)
            .cogroup(group_by_tile(costs))
            .applyInArrow(search, _COST_SCHEMA)
        )
        min_costs = candidates.groupBy(*CELL).agg(
            F.min(struct("cost", "pending")).alias("best")
        )
        costs, metrics = checkpoint.advance(
            min_costs.select(*CELL, "best.*"), "path-costs", pending=count_if("pending")
        )
        if not metrics["pending"]:
            return costs.drop("pending")


def _search_tile(
    tile: tuple, tile_cells: int, edges: pa.Table, known_costs: pa.Table
) -> pa.Table:
    """Run Dijkstra's algorithm from a tile's pending cells, backwards along edges ending in it.

    Cells reached outside the tile are returned as pending candidates for their own tiles.
    """
    incoming_edges = defaultdict(list)
    for edge in edges.to_pylist():
        source = (edge["from_lat"], edge["from_lon"])
        incoming_edges[edge["cell_lat"], edge["cell_lon"]].append(
            (source, edge["cost"])
        )

    rows = known_costs.to_pylist()
    costs = {(row["cell_lat"], row["cell_lon"]): row["cost"] for row in rows}
    queue = sorted(
        (r["cost"], (r["cell_lat"], r["cell_lon"])) for r in rows if r["pending"]
    )
    while queue:
        cost, cell = heapq.heappop(queue)
        for source, edge_cost in incoming_edges.pop(cell, ()):
            if cost + edge_cost < costs.get(source, math.inf):
                costs[source] = cost + edge_cost
                heapq.heappush(queue, (cost + edge_cost, source))

    result_rows = [
        {
            "cell_lat": lat,
            "cell_lon": lon,
            "cost": cost,
            "pending": (lat // tile_cells, lon // tile_cells) != tile,
        }
        for (lat, lon), cost in costs.items()
    ]
    return pa.Table.from_pylist(
        result_rows, known_costs.drop_columns(list(_TILE)).schema
    )
