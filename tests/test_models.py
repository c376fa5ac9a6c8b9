"""Test models against direct solutions and held-out baselines, and sketches against exact counts."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from milepost import route
from milepost.feeds import EMERGENCY, FEEDS, VEHICLE, WEATHER
from milepost.operators.clustering import with_cluster
from milepost.plans import estimates, models, weather
from milepost.registry import get_reference_sql
from milepost.sources.tables import read_feed
from tests.support import (
    assert_same_rows,
    at,
    frame,
    haversine_km,
    run_sql,
    sample_data_dir,
    write_rows,
)

TICK_KEY = ["device_id", "ts"]


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(get_reference_sql(name), data_dir).to_pandas()


def join_on_tick(actual, expected: pd.DataFrame) -> pd.DataFrame:
    """Join actual and expected rows on the tick key, asserting a one-to-one match."""
    joined = expected.merge(
        actual.toArrow().to_pandas(),
        "outer",
        TICK_KEY,
        suffixes=("", "_found"),
        indicator=True,
    )
    assert len(joined) == len(expected) and (joined["_merge"] == "both").all()
    return joined


def test_speed_model_matches_least_squares_fit(spark, data_dir):
    examples = run_reference_sql("speed_examples", data_dir).assign(intercept=1.0)
    expected = []
    if len(examples):
        terms = ["intercept", "precipitation", "temperature", "wind_speed"]
        weights, (rss,), *_ = np.linalg.lstsq(examples[terms], examples["speed"])
        rmse = math.sqrt(rss / len(examples))
        expected = [(*pair, len(examples), rmse) for pair in zip(terms, weights)]
    assert_same_rows(models.fit_speed_model(spark, data_dir), expected)


@pytest.mark.parametrize("wind", [lambda rain: 0.1, lambda rain: 0.3 * rain + 0.7])
def test_speed_model_is_empty_for_constant_or_collinear_predictor(spark, wind):
    ticks = [
        {
            "device_id": "d",
            "ts": at(n),
            "speed": 10.0 + n,
            "precipitation": n / 3,
            "temperature": float(n * n % 11),
            "wind_speed": wind(n / 3),
        }
        for n in range(30)
    ]
    vehicle_df, weather_df = (
        frame(spark, feed.schema, ticks) for feed in (VEHICLE, WEATHER)
    )
    assert models.fit_speed(vehicle_df, weather_df).isEmpty()


def incident_risk_predictions(spark, data_dir: str) -> pd.DataFrame:
    ticks = run_reference_sql("risk_ticks", data_dir)
    holdout = ticks[ticks["ts"] >= models.TRAINING_CUTOFF]
    return join_on_tick(models.predict_incident_risk(spark, data_dir), holdout)


def test_risk_is_predicted_for_every_holdout_tick(spark, data_dir):
    ticks = incident_risk_predictions(spark, data_dir)
    assert (ticks["had_incident"] == ticks["had_incident_found"]).all()
    assert ticks["risk"].between(0, 1).all()


def test_risk_ranks_holdout_ticks_better_than_precipitation(spark):
    ticks = incident_risk_predictions(spark, sample_data_dir("sf0.1"))
    had_incident = ticks["had_incident"]
    mean_ranks = ticks[["risk", "precipitation"]].rank()[had_incident].mean()
    assert mean_ranks["risk"] > mean_ranks["precipitation"]
    assert ticks["risk"].mean() == pytest.approx(had_incident.mean(), rel=0.2)


def test_reports_after_training_cutoff_do_not_leak_into_risk(spark, data_dirs):
    vehicle_df, weather_df, reports_df = (
        read_feed(spark, data_dirs["sample"], feed)
        for feed in (VEHICLE, WEATHER, EMERGENCY)
    )
    with_holdout, without_holdout = (
        models.score_incident_risk(
            vehicle_df, weather_df, reports, models.TRAINING_CUTOFF
        ).drop("had_incident")
        for reports in (
            reports_df,
            reports_df.filter(col("ts") < models.TRAINING_CUTOFF),
        )
    )
    assert_same_rows(with_holdout, without_holdout.toArrow())


def arrival_train_and_predictions(
    spark, data_dir: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    fixes = run_reference_sql("approaches", data_dir)
    locations = zip(fixes["latitude"], fixes["longitude"])
    fixes["km"] = [
        haversine_km(*location, *route.DESTINATION) for location in locations
    ]
    is_holdout = fixes["arrived_ts"] >= models.TRAINING_CUTOFF
    return fixes[~is_holdout], join_on_tick(
        models.predict_arrival_time(spark, data_dir), fixes[is_holdout]
    )


def test_arrival_time_is_predicted_for_every_holdout_gps_fix(spark, data_dir):
    _, holdout = arrival_train_and_predictions(spark, data_dir)
    assert (holdout["actual_seconds"] == holdout["actual_seconds_found"]).all()
    assert holdout["predicted_seconds"].between(0, math.inf, inclusive="left").all()


def test_arrival_model_beats_constant_pace_baseline_on_holdout(spark):
    training, holdout = arrival_train_and_predictions(spark, sample_data_dir("sf0.1"))
    holdout["constant"] = (
        holdout["km"] * (training["actual_seconds"] / training["km"]).median()
    )
    errors = (
        holdout[["predicted_seconds", "constant"]]
        .sub(holdout["actual_seconds"], axis=0)
        .abs()
    )
    for subset in (errors, errors[holdout["km"] < 2 * route.APPROX_LENGTH_KM]):
        assert subset["predicted_seconds"].mean() < subset["constant"].mean()


def test_readings_are_assigned_to_nearest_regime_centroid(spark, data_dir):
    readings = join_on_tick(
        weather.cluster_weather_regimes(spark, data_dir),
        run_reference_sql("regime_readings", data_dir),
    )
    assert readings["regime"].isin(range(4)).all()
    if len(readings):
        points = readings[list(weather.REGIME_FEATURES)]
        points = (points - points.mean()) / points.std()
        centroids = points.groupby(readings["regime"]).mean()
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assert (
            centroids.index[distances.argmin(axis=1)] == readings["regime"]
        ).mean() >= 0.99


def test_regime_inertia_is_close_to_best_reference_k_means_run(spark, data_dirs):
    actual = weather.cluster_weather_regimes(spark, data_dirs["sample"])
    readings = join_on_tick(
        actual, run_reference_sql("regime_readings", data_dirs["sample"])
    )
    points = readings[list(weather.REGIME_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_centroids(labels: np.ndarray) -> np.ndarray:
        return np.array([points[labels == label].mean(axis=0) for label in range(4)])

    def run_k_means(seed: int) -> np.ndarray:
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = compute_centroids(labels)
        return labels

    def compute_inertia(labels: np.ndarray) -> float:
        return ((points - compute_centroids(labels)[labels]) ** 2).sum()

    best_inertia = min(compute_inertia(run_k_means(seed)) for seed in range(30))
    assert compute_inertia(readings["regime"].to_numpy()) <= 1.02 * best_inertia


def test_clustering_recovers_imbalanced_synthetic_clusters(spark):
    rng = np.random.default_rng(6)
    corners = [(0, 0)] * 700 + [(9, 0)] * 200 + [(0, 9)] * 70 + [(9, 9)] * 30
    rows = [(str(corner), *rng.normal(corner, 0.5).tolist(), 0.1) for corner in corners]
    df = frame(spark, "corner string, x double, y double, constant double", rows)
    actual = with_cluster(df, ["x", "y", "constant"], 4, "cluster")
    pairs = actual.select("corner", "cluster").distinct().collect()
    assert sorted(cluster for _, cluster in pairs) == [0, 1, 2, 3]


def test_clustering_handles_fewer_points_than_clusters(spark):
    actual = with_cluster(
        frame(spark, "x double", [(1.0,), (1.0,), (2.0,)]), ["x"], 4, "cluster"
    )
    assert actual.distinct().count() == actual.select("cluster").distinct().count() == 2


@pytest.fixture(scope="module")
def many_devices(tmp_path_factory) -> str:
    """Write feeds with too many devices for an exact sketch, some near the reporting thresholds."""
    output_dir = tmp_path_factory.mktemp("many-devices")
    ids = [*map(str, range(39_106)), *["hot"] * 20_000, *["in"] * 600, *["out"] * 294]
    rows = [
        {"device_id": device_id, "ts": at(days=n % 5 * 3)}
        for n, device_id in enumerate(ids)
    ]
    for feed in FEEDS:
        rows.reverse()
        write_rows(output_dir / f"{feed.name}.parquet", feed.schema, rows)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward", "empty", "many"])
def fleet_dir(request, data_dirs, many_devices) -> str:
    return data_dirs.get(request.param, many_devices)


def test_active_devices_are_estimated_within_five_percent(spark, fleet_dir):
    records = run_reference_sql("all_records", fleet_dir).dropna(subset=TICK_KEY)
    dates = records["ts"].dt.tz_convert("UTC").dt.date
    days = estimates.approx_active_devices(spark, fleet_dir).collect()
    assert {
        day.event_date: day.records for day in days
    } == dates.value_counts().to_dict()
    for day in days:
        for estimate, lookback_days in (
            (day.daily_devices, 0),
            (day.weekly_devices, 6),
        ):
            in_period = dates.between(
                day.event_date - timedelta(lookback_days), day.event_date
            )
            exact = records["device_id"][in_period].nunique()
            assert estimate == pytest.approx(exact, rel=0.05)


def test_heavy_hitters_are_reported_and_low_volume_devices_excluded(spark, fleet_dir):
    records = run_reference_sql("all_records", fleet_dir).dropna(subset="device_id")
    counts = records.value_counts(["feed", "device_id"])
    feed_sizes = records["feed"].value_counts()
    actual = estimates.approx_chatty_devices(spark, fleet_dir).collect()
    for feed, device, estimate, feed_rows in actual:
        assert (
            feed_rows == feed_sizes[feed] and counts[feed, device] >= 0.005 * feed_rows
        )
        assert abs(estimate - counts[feed, device]) <= 0.005 * feed_rows
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.01 * feed_sizes[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in actual}


def test_delivery_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    messages = run_reference_sql("decoded_messages", data_dir).dropna(subset="ts")
    messages["lag"] = (messages["broker_ts"] - messages["ts"]).dt.total_seconds()
    actual = estimates.approx_delivery_lag(spark, data_dir).collect()
    assert sorted(row.topic for row in actual) == sorted(set(messages["topic"]))
    for topic, count, overdue, *quantiles in actual:
        lags = np.sort(messages["lag"][messages["topic"] == topic])
        assert (count, overdue) == (len(lags), (lags > 120).sum())
        for fraction, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((fraction - 0.005) * count), 1)
            max_rank = min(math.ceil((fraction + 0.005) * count), count)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]
