"""K-means clustering for low-dimensional numeric data, using few passes over the input.

K-means is sensitive to initialization, and each restart takes many passes. Restarts therefore run
on a grid summary whose size is bounded regardless of row count. The best result is then refined on
the full dataset until almost no cluster assignments change.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    width_bucket,
)

from milepost.sources.scratch import materialize_with_metrics

_MAX_GRID_CELLS = 20_736
# Measured in standard deviations from the mean. Outliers fall into the outermost cells.
_GRID_HALF_WIDTH = 3.0
_NUM_RESTARTS = 16
_MAX_ITERATIONS = 1_000
_CONVERGENCE_TOLERANCE = 0.005


def with_cluster(
    df: DataFrame, columns: Sequence[str], n_clusters: int, output_col: str
) -> DataFrame:
    """Add a zero-based cluster id from the standardized ``columns``, whose values must be finite."""
    df, metrics = materialize_with_metrics(
        df,
        "cluster-input",
        means=array(*map(avg, columns)),
        spreads=array(*map(stddev_pop, columns)),
    )
    if not metrics["rows"]:
        return df.withColumn(output_col, lit(0))

    features = [f"_scaled_{column}" for column in columns]
    scaled_df = df.withColumns(
        {
            feature: (col(column) - mean) / stddev if stddev else lit(0.0)
            for feature, column, mean, stddev in zip(
                features, columns, metrics["means"], metrics["spreads"]
            )
        }
    )
    centroids = _initialize_centroids(*_grid_summary(scaled_df, features), n_clusters)
    return scaled_df.select(
        *df.columns,
        _nearest(features, _refine_centroids(scaled_df, features, centroids)).alias(
            output_col
        ),
    )


def _collect_group_totals(
    df: DataFrame, features: Sequence[str], *keys: Column
) -> tuple[np.ndarray, ...]:
    """Collect each group's keys, row count and feature sums. The group count must be bounded."""
    totals = np.array(
        df.groupBy(*keys).agg(count("*"), *map(F.sum, features)).collect()
    )
    totals = totals[np.lexsort(totals.T[: len(keys)])]
    return (
        totals[:, : len(keys)].astype(int),
        totals[:, len(keys)],
        totals[:, len(keys) + 1 :],
    )


def _grid_summary(
    df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    n_bins = int(_MAX_GRID_CELLS ** (1 / len(features)))
    bin_args = (lit(-_GRID_HALF_WIDTH), lit(_GRID_HALF_WIDTH), max(n_bins - 2, 1))
    _, counts, sums = _collect_group_totals(
        df, features, *[width_bucket(feature, *bin_args) for feature in features]
    )
    return sums / counts[:, None], counts


def _compute_centroids(
    labels: np.ndarray, counts: np.ndarray, sums: np.ndarray, prev_centroids: np.ndarray
) -> np.ndarray:
    """Return the mean of each cluster. Empty clusters keep their previous centroid."""
    membership = labels == np.arange(len(prev_centroids))[:, None]
    weights = (membership @ counts)[:, None]
    return np.where(
        weights > 0, membership @ sums / np.maximum(weights, 1), prev_centroids
    )


def _initialize_centroids(
    points: np.ndarray, counts: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Run weighted k-means++ several times and return the centroids with the lowest inertia."""
    rng = np.random.default_rng(0)
    sums = points * counts[:, None]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        seed_indices, weights = [], counts
        while len(seed_indices) < n_clusters and weights.any():
            seed_indices.append(rng.choice(len(points), p=weights / weights.sum()))
            weights = counts * squared_distances(points[seed_indices]).min(axis=1)
        centroids = points[seed_indices]
        for _ in range(_MAX_ITERATIONS):
            new_centroids = _compute_centroids(
                squared_distances(centroids).argmin(axis=1), counts, sums, centroids
            )
            if np.array_equal(new_centroids, centroids):
                return centroids
            centroids = new_centroids
        raise ArithmeticError(
            f"k-means has not settled on the grid after {_MAX_ITERATIONS} steps"
        )

    candidates = [run_kmeans() for _ in range(_NUM_RESTARTS)]
    return min(
        candidates,
        key=lambda centroids: counts @ squared_distances(centroids).min(axis=1),
    )


def _refine_centroids(
    df: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on all rows. Each pass also counts rows reassigned by the last update."""
    prev_centroids = centroids
    for iteration in range(_MAX_ITERATIONS):
        labels, counts, sums = _collect_group_totals(
            df,
            features,
            _nearest(features, prev_centroids).alias("old"),
            _nearest(features, centroids).alias("new"),
        )
        if (
            iteration
            and counts[labels[:, 0] != labels[:, 1]].sum()
            <= _CONVERGENCE_TOLERANCE * counts.sum()
        ):
            return prev_centroids
        prev_centroids = centroids
        centroids = _compute_centroids(labels[:, 1], counts, sums, centroids)
    raise ArithmeticError(f"k-means has not settled after {_MAX_ITERATIONS} steps")


def _nearest(features: Sequence[str], centroids: np.ndarray) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(features, centroid)
        )
        for centroid in centroids.tolist()
    ]
    distances = array(*map(expr, distance_exprs))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
