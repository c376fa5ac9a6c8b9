"""Test the skew-resistant operators against brute-force results on inputs with a hot key."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    lag,
    reverse,
    spark_partition_id,
    zeroifnull,
)

from milepost import route
from milepost.operators import graphs, joins, linkage, ordered, paths, proximity, ranks
from milepost.operators.sightings import count_within
from milepost.session import HOT_KEY_SETTING, TASK_ROWS_SETTING, temporary_setting
from tests.support import assert_same_rows, at, frame, haversine_km, to_sorted_tuples

LOCATION_SCHEMA = "struct<ts: timestamp, latitude: double, longitude: double>"
PROXIMITY_THRESHOLD = proximity.ProximityThreshold(km=1.0, seconds=120)


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(1)
    events = {
        (rng.choice("hhhab"), at(30 * rng.randrange(-150, 150))) for _ in range(400)
    }
    rows = [(*event, float(rng.choice([1, 1, 1, 2, 7]))) for event in sorted(events)]
    return frame(
        spark, "key string, ts timestamp, value double", [*rows, ("lone", at(), 1.0)]
    )


@pytest.fixture(
    params=[(20, False), (200, False), (200, True), (10**9, False)], ids=str
)
def orders(request, spark):
    """Yield a time-sliced ordering and the plain window spec whose results it must match."""
    slice_seconds, descending = request.param
    window = Window.partitionBy("key").orderBy(desc("ts") if descending else asc("ts"))
    with temporary_setting(spark, ordered.SLICE_SECONDS_KEY, str(slice_seconds)):
        yield ordered.order_by_time("key", descending=descending), window


def test_running_sums_match_plain_window(series, orders):
    actual = ordered.with_running_aggregate(
        series, orders[0], ordered.SUM, {"total": col("value")}
    )
    assert_same_rows(
        actual,
        to_sorted_tuples(series.withColumn("total", F.sum("value").over(orders[1]))),
    )


def test_recent_values_match_plain_window(series, orders):
    recent = reverse(collect_list("value").over(orders[1].rowsBetween(-3, 0)))
    actual = ordered.with_recent_values(series, orders[0], "value", 4, "recent")
    assert_same_rows(actual, to_sorted_tuples(series.withColumn("recent", recent)))


def test_running_total_of_steps_matches_plain_window(series, orders):
    actual = ordered.with_running_total(
        series, orders[0], ["value"], lambda a, b: a.value * b.value
    )
    steps = series.withColumn("step", lag("value").over(orders[1]) * col("value"))
    expected = steps.withColumn("total", zeroifnull(F.sum("step").over(orders[1])))
    assert_same_rows(actual.drop("previous"), to_sorted_tuples(expected))


def test_runs_and_changed_rows_match_python_groupby(series, orders):
    rows = sorted(to_sorted_tuples(series), reverse=orders[0].descending)
    runs = [
        list(run) for _, run in itertools.groupby(rows, lambda row: (row[0], row[2]))
    ]
    assert_same_rows(
        ordered.get_changed_rows(series, orders[0], ["value"]), [run[0] for run in runs]
    )

    actual = ordered.collapse_runs(
        series,
        orders[0],
        ["value"],
        lambda a, b: a.value == b.value,
        step=lambda a, b: b.value,
    )
    assert_same_rows(
        actual.select("key", "first.ts", "last.ts", "size", "length").toDF(*"abcde"),
        [
            (*run[0][:2], run[-1][1], len(run), (len(run) - 1) * run[0][2])
            for run in runs
        ],
    )


def test_hot_key_is_split_into_task_sized_slices(spark, tmp_path):
    exprs = (
        "if(id % 10 = 0, 'quiet', 'dense') AS key",
        "timestamp_millis(id * 50) AS ts",
    )
    spark.range(10_000).selectExpr(*exprs).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    with temporary_setting(spark, HOT_KEY_SETTING, "200"):
        slices = df.groupBy(
            "key", ordered.time_slice(df, ordered.order_by_time("key"))
        ).count()
    assert slices.agg(F.max("count")).first()[0] < 250 and slices.count() < 60


def test_extreme_value_does_not_corrupt_later_trailing_totals(spark):
    rows = [("k", at(30 * n), 1e300 if n == 2 else 1.0) for n in range(-5, 15)]
    df = frame(spark, "key string, ts timestamp, value double", rows)
    window_frames = [
        [row[2] for row in rows[max(n - 3, 0) : n]] for n in range(len(rows))
    ]
    assert_same_rows(
        ordered.with_trailing_totals(df, ["key"], "value", 90),
        [
            (*row, len(values), float(sum(values)))
            for row, values in zip(rows, window_frames)
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("has_copies", [False, True])
def test_salted_join_matches_plain_join(spark, as_if_large, how, has_copies):
    facts = spark.range(0, 90, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id % 5, 0)) AS key"
    )
    lookup = frame(
        spark, "key long, label string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    expected = facts.join(lookup, "key", how)
    actual = joins.salted_join(facts, lookup, ["key"], how, has_copies=has_copies)
    assert_same_rows(actual.select(expected.columns), to_sorted_tuples(expected))


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates = spark.range(0, 600, 1, 1).selectExpr("id div 1000 AS key")
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = joins.salted_join(
            duplicates, spark.range(5).toDF("key"), ["key"], has_copies=True
        )
        sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 600 and max(sizes) < 400


def test_percentiles_are_exact_for_ties_signs_and_null_groups(spark, as_if_large):
    rng = np.random.default_rng(2)
    groups = {
        "wide": [*rng.normal(0, 1e6, 200), -1e300, 1e300],
        "narrow": 25 + rng.random(200) / 1e6,
        "tied": [0.0] * 100 + [-0.0, 1.0, 2.0],
        None: [4.0],
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    fractions = {"least": 0.0, "median": 0.5, "high": 0.985, "most": 1.0}
    actual = ranks.summarize_with_percentiles(
        frame(spark, "key string, value double", rows),
        ["key"],
        [count("*")],
        "value",
        fractions,
    )
    assert_same_rows(
        actual,
        [
            (k, len(v), *np.quantile(v, list(fractions.values())))
            for k, v in groups.items()
        ],
    )


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    node_components = {node: {node} for node in nodes}
    for a, b in edges:
        if node_components[a] is not node_components[b]:
            node_components[a].update(node_components[b])
            node_components.update(
                dict.fromkeys(node_components[b], node_components[a])
            )
    return node_components


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark, as_if_large):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(500, n) for n in range(501, 700)]
        + [(450, 450)]
    )
    actual = graphs.with_component_totals(
        spark.range(700).toDF("node"),
        frame(spark, "node long, neighbour long", edges),
        [F.min("node").alias("least"), count("*").alias("size")],
    )
    expected = components(range(700), edges).items()
    assert_same_rows(
        actual, [(node, min(group), len(group)) for node, group in expected]
    )


def generate_locations() -> list[tuple]:
    """Generate locations on the route, near the pole and across the date line, plus one hotspot."""
    rng = random.Random(3)

    def sample_near(latitude: float, longitude: float, spread: float) -> tuple:
        wrapped_longitude = (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180
        return (
            at(30 * rng.randrange(60)),
            latitude - rng.uniform(0, 0.04),
            wrapped_longitude,
        )

    areas = [(52.0, -1.0, 0.03), (90.0, 0.0, 180.0), (0.02, 180.0, 0.02)]
    return [sample_near(*area) for area in areas for _ in range(80)] + [
        (at(900), 51.98, -1.0)
    ] * 100


def is_within_threshold(a: tuple, b: tuple) -> bool:
    in_time_window = abs((a[0] - b[0]).total_seconds()) <= PROXIMITY_THRESHOLD.seconds
    return in_time_window and haversine_km(*a[1:], *b[1:]) <= PROXIMITY_THRESHOLD.km


@pytest.mark.parametrize("task_rows", ["200", "5000", "100000"])
def test_count_within_counts_distinct_devices_and_ticks(spark, as_if_large, task_rows):
    rng = random.Random(7)
    hotspot = [(at(rng.randrange(200)), rng.gauss(52, 0.004), -1.0) for _ in range(500)]
    locations = generate_locations() + hotspot
    sightings = [
        (rng.choice(["hot", f"d{rng.randrange(30)}"]), loc) for loc in locations * 3
    ]
    df = frame(spark, f"device_id string, place {LOCATION_SCHEMA}", sightings)

    expected = []
    for centre in set(locations):
        ticks = {
            (device, loc[0])
            for device, loc in sightings
            if is_within_threshold(centre, loc)
        }
        expected.append((*centre, len({device for device, _ in ticks}), len(ticks)))
    with temporary_setting(spark, TASK_ROWS_SETTING, task_rows):
        actual = count_within(df, df, PROXIMITY_THRESHOLD)
    assert_same_rows(actual.select("place.*", "devices", "ticks"), expected)


@pytest.mark.parametrize("most_pairs", [1, 10**6])
def test_clusters_match_connected_components_of_nearby_pairs(
    spark, as_if_large, monkeypatch, most_pairs
):
    monkeypatch.setattr(linkage, "_MOST_PAIRS", most_pairs)
    locations = list(enumerate(generate_locations()))
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(locations, 2)
        if is_within_threshold(a, b)
    ]
    expected = components(range(len(locations)), edges)
    assert len({min(group) for group in expected.values()}) > 20

    actual = linkage.cluster_by_distance(
        frame(spark, f"key long, place {LOCATION_SCHEMA}", locations),
        "key",
        PROXIMITY_THRESHOLD,
    )
    assert_same_rows(
        actual, [(key, min(group), len(group)) for key, group in expected.items()]
    )


def test_nearby_disjoint_dense_clusters_need_few_comparisons(spark, monkeypatch):
    """Use two diagonal lines 1,060 m apart whose bounding boxes are well within the threshold."""
    comparison_counts = []
    original_compare = linkage._compare_members

    def spy_compare_members(pairs, *args):
        comparison_counts.append(pairs.selectExpr("sum(a.size * b.size)").first()[0])
        return original_compare(pairs, *args)

    monkeypatch.setattr(linkage, "_compare_members", spy_compare_members)
    monkeypatch.setattr(linkage, "_MOST_PAIRS", 10_000)
    size, offset = 3000, 1.06 / 111.195 / math.sqrt(2)
    locations = [
        (at(), n * 1e-6 + side * offset, n * 1e-6 - side * offset)
        for side in (0, 1)
        for n in range(size)
    ]
    points = frame(spark, f"key long, place {LOCATION_SCHEMA}", enumerate(locations))
    actual = (
        linkage.cluster_by_distance(points, "key", PROXIMITY_THRESHOLD)
        .drop("key")
        .distinct()
    )
    assert to_sorted_tuples(actual) == [(0, size), (size, size)]
    assert sum(comparison_counts) < size * size / 100


def test_shortest_paths_cross_tile_boundaries_in_any_direction(spark):
    rng, span = random.Random(4), range(-6, 6)
    edges = [
        (lat + d_lat, lon + d_lon, lat, lon, rng.choice([0.5, 1.0, 40.0]))
        for lat, lon, d_lat, d_lon in itertools.product(
            span, span, (-1, 0, 1), (-1, 0, 1)
        )
        if (d_lat or d_lon) and rng.random() < 0.45
    ]
    costs = defaultdict(lambda: math.inf, {(0, 0): 0.0})
    for _ in range(len(span) ** 2):
        for edge in edges:
            costs[edge[:2]] = min(costs[edge[:2]], costs[edge[2:4]] + edge[4])

    schema = "from_lat int, from_lon int, cell_lat int, cell_lon int, cost double"
    actual = paths.shortest_path_costs(
        frame(spark, schema, edges), (0, 0), tile_cells=4
    )
    assert_same_rows(
        actual, [(*cell, cost) for cell, cost in costs.items() if cost < math.inf]
    )


def test_nearest_waypoint_matches_brute_force(spark):
    rng = random.Random(5)
    waypoints = to_sorted_tuples(route.waypoints(spark))
    positions = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)] + [
        (latitude + rng.uniform(-0.15, 0.15), longitude + rng.uniform(-0.2, 0.2))
        for _, latitude, longitude in waypoints * 60
    ]
    expected = [
        (
            *position,
            *min(
                (haversine_km(*position, *coords), index)
                for index, *coords in waypoints
            ),
        )
        for position in positions
    ]
    df = frame(spark, "latitude double, longitude double", positions)
    assert_same_rows(route.with_nearest_waypoint(df), expected)
    assert_same_rows(
        route.with_nearest_waypoint(df, 2), [r for r in expected if r[2] <= 2]
    )
