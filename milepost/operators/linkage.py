"""Single-linkage clustering of points in space and time."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)

from milepost.frames import union_by_name
from milepost.functions import clock, geo
from milepost.operators.graphs import with_component_totals
from milepost.operators.joins import salted_join
from milepost.operators.proximity import AXES, Grid, ProximityThreshold, coordinates
from milepost.operators.skew import find_hot_keys
from milepost.sources.scratch import materialize, materialize_with_metrics

# Two cells with more member pairs than this are subdivided before any pairwise comparison.
_MOST_PAIRS = 1_000_000
# Each level splits every axis into 4, down to cells about the size of the proximity margin.
_CELL_SUBDIVISIONS = 4
_MAX_DEPTH = 4


def cluster_by_distance(
    points: DataFrame, key: str, reach: ProximityThreshold
) -> DataFrame:
    """Cluster points transitively connected within the ``reach`` threshold (single linkage).

    Each row has a unique ``key`` and a ``place``. Returns the key, ``cluster`` (the smallest key
    in the cluster) and ``cluster_size``.

    Points are bucketed into grid cells small enough that all points in a cell are within the
    threshold of each other. Each cell is then a single graph node, however dense, and its
    internal pairs are never enumerated.
    """
    coords = _to_axis_struct(coordinates(col("place"))).alias("at")
    members, metrics = materialize_with_metrics(
        points.select(key, "place", coords, _cell_index(reach, 0).alias("cell")),
        "cluster-members",
    )
    hot_keys = find_hot_keys(members, ["cell"], metrics["rows"])
    cells = materialize(
        _compute_bounding_boxes(members, F.min(key).alias("node")), "cluster-cells"
    )
    edges = union_by_name(
        _find_cell_edges(_find_neighbour_cells(cells, reach), members, hot_keys, reach)
    )
    clusters = with_component_totals(
        cells.select("cell", "node", "size"),
        edges.select("link.*"),
        [F.min("node").alias("cluster"), F.sum("size").alias("cluster_size")],
    )
    labelled = salted_join(members, clusters, ["cell"], hot_keys=hot_keys)
    return labelled.select(key, "cluster", "cluster_size")


def _to_axis_struct(values: Sequence[Column]) -> Column:
    return struct(*[value.alias(axis) for axis, value in zip(AXES, values)])


def _cell_index(reach: ProximityThreshold, depth: int) -> Column:
    """Return the cell index of ``place``; at depth 1 or more, its subcell in the parent cell."""
    place = col("place")
    side_km = reach.km / math.sqrt(3) * 0.999
    subdivisions = _CELL_SUBDIVISIONS**depth
    bucket = clock.time_bucket(place["ts"], reach.seconds)
    bucket_offset = (
        unix_micros(place["ts"]) / (reach.seconds * clock.MICROS_PER_SECOND) - bucket
    )
    indexes = [
        floor(coord / side_km * subdivisions) for coord in geo.to_cartesian_km(place)
    ]
    return _to_axis_struct(
        [floor(bucket_offset * subdivisions) if depth else bucket, *indexes]
    )


def _compute_bounding_boxes(members: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the size, bounding box, and earliest and latest member of each ``cell``."""
    corners = [
        _to_axis_struct([agg_func(f"at.{axis}") for axis in AXES]).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]
    return members.groupBy("cell").agg(
        count("*").alias("size"),
        F.min("place").alias("earliest"),
        F.max("place").alias("latest"),
        *corners,
        *extra_aggregates,
    )


def _find_neighbour_cells(cells: DataFrame, reach: ProximityThreshold) -> DataFrame:
    """Return a candidate ``link`` for cells ``a`` and ``b`` with bounding boxes in ``reach``."""
    grid = Grid(radii=[1, 2, 2, 2], width=2)
    cell_coords = [col(f"cell.{axis}") for axis in AXES]
    cell_struct = struct(*cells.columns)
    a = col("a")
    b = col("b")
    # Spark's size estimate ignores the replicated rows, so hint a merge join to avoid a broadcast.
    replicated = (
        grid.in_near_blocks(cells, cell_coords)
        .select("_block", cell_struct.alias("b"))
        .hint("merge")
    )
    return (
        grid.in_own_block(cells, cell_coords)
        .select("_block", cell_struct.alias("a"))
        .join(replicated, "_block")
        .filter((a["cell"] < b["cell"]) & reach.may_span(a, b))
        .select(
            struct(a["node"].alias("node"), b["node"].alias("neighbour")).alias("link"),
            a,
            b,
        )
    )


def _find_cell_edges(
    pairs: DataFrame,
    members: DataFrame,
    crowds: dict[int, int],
    reach: ProximityThreshold,
    depth: int = 0,
) -> Iterator[DataFrame]:
    """Yield the ``link`` edges of the cell ``pairs`` that have members within ``reach``.

    Checking the earliest and latest members confirms most edges. Of the remaining pairs, small
    ones are compared member by member. Large ones are subdivided recursively, keeping only
    subcells whose bounding boxes are still within the threshold. ``crowds`` holds the hot
    ``cell`` keys of ``members``.
    """
    a, b = col("a"), col("b")
    is_large = (a["size"].cast("double") * b["size"] > _MOST_PAIRS) & lit(
        depth < _MAX_DEPTH
    )
    state = when(reach.spans(a["latest"], b["earliest"]), "proven").when(
        is_large, "large"
    )
    pairs, metrics = materialize_with_metrics(
        pairs.withColumn("state", state.otherwise("small")),
        "cluster-pairs",
        **{name: count_if(col("state") == name) for name in ("small", "large")},
    )
    yield (confirmed_edges := pairs.filter("state = 'proven'").select("link"))
    unresolved = (
        pairs.join(confirmed_edges.distinct(), "link", "left_anti") if depth else pairs
    )
    if metrics["small"]:
        yield _compare_members(
            unresolved.filter("state = 'small'"), members, crowds, reach
        )
    if not metrics["large"]:
        return

    large_pairs = unresolved.filter("state = 'large'").selectExpr(
        "link", "a.cell AS x", "b.cell AS y"
    )
    cells_to_split = large_pairs.select(
        explode(array("x", "y")).alias("cell")
    ).distinct()
    members = salted_join(members, cells_to_split, ["cell"], "left_semi", crowds)
    subcell = struct(
        col("cell").alias("parent"), _cell_index(reach, depth + 1).alias("part")
    )
    members, metrics = materialize_with_metrics(
        members.withColumn("cell", subcell), "cluster-members"
    )
    subcells = _compute_bounding_boxes(members).select("cell.parent", struct("*"))
    pairs = large_pairs.join(subcells.toDF("x", "a"), "x").join(
        subcells.toDF("y", "b"), "y"
    )
    pairs = pairs.filter(reach.may_span(a, b)).select("link", a, b)
    crowds = find_hot_keys(members, ["cell"], metrics["rows"])
    yield from _find_cell_edges(pairs, members, crowds, reach, depth + 1)


def _compare_members(
    pairs: DataFrame,
    members: DataFrame,
    crowds: dict[int, int],
    reach: ProximityThreshold,
) -> DataFrame:
    """Find edges by semi-joining each pair's boundary points, stopping at a point's first match."""
    pair = expr("struct(link, a.cell AS a, b.cell AS b) AS pair")

    def get_boundary_points(side: str, other_side: str, alias: str) -> DataFrame:
        pair_bounds = pairs.select(
            pair, col(f"{side}.cell"), col(other_side).alias("box")
        )
        point_box = struct(col("at").alias("low"), col("at").alias("high"))
        return (
            salted_join(members, pair_bounds, ["cell"], hot_keys=crowds)
            .filter(reach.may_span(point_box, col("box")))
            .select("pair", col("place").alias(alias))
            .distinct()
        )

    left_points, metrics = materialize_with_metrics(
        get_boundary_points("a", "b", "here"), "cluster-borders"
    )
    matches = salted_join(
        left_points,
        get_boundary_points("b", "a", "there"),
        ["pair"],
        "left_semi",
        find_hot_keys(left_points, ["pair"], metrics["rows"]),
        condition=reach.spans(col("here"), col("there")),
    )
    return matches.select("pair.link").distinct()
