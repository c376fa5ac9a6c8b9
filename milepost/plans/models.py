"""Models trained on the feeds: speed, incident risk and arrival time.

Each model uses its full training set. Spark first reduces the data to bounded-size aggregates,
so that fitting does not rescan the feeds.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    rint,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from milepost import route, telemetry
from milepost.feeds import EMERGENCY, SPEED, EVENT_KEY, VEHICLE, WEATHER, Field
from milepost.frames import create_literal_df
from milepost.functions import clock
from milepost.functions.values import all_of, present, null_if_out_of_range
from milepost.registry import query
from milepost.sources.scratch import materialize, materialize_with_metrics
from milepost.sources.tables import read_feed

# The registered queries train on data before this timestamp and predict on the rest.
TRAINING_CUTOFF = datetime(2025, 3, 13, tzinfo=UTC)

SPEED_PREDICTORS = tuple(
    map(WEATHER.field, ("precipitation", "temperature", "wind_speed"))
)
RISK_FEATURES = (*SPEED_PREDICTORS, WEATHER.field("humidity"))

# Predictors are collinear if their scaled covariance matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12
# Risk features are quantized to this many equal steps of their range, for training and scoring.
_FEATURE_STEPS = {"precipitation": 100, "speed": 15}
_DEFAULT_FEATURE_STEPS = 5
_MAX_ITERATIONS = 500
# A distance band's pace outweighs the overall pace once it has more than this many examples.
_PRIOR_EXAMPLES = 500
# Fallback pace when no training journey has arrived: 25 mph, the midpoint of typical speeds.
_DEFAULT_SECONDS_PER_KM = 89.5


def _normalize(field: Field) -> Column:
    """Scale a sensor's range to [-1, 1] to keep sums of squares numerically stable."""
    return (col(field.column) - _midpoint(field)) / _half_range(field)


def _midpoint(field: Field) -> float:
    return sum(field.bounds) / 2


def _half_range(field: Field) -> float:
    return field.bounds[1] - _midpoint(field)


def fit_speed(vehicle_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Regress speed on same-tick weather by least squares; return no rows if the fit is not unique.

    The training examples are the cross product of each tick's distinct speed and weather readings.
    Sums over a cross product factor into products of sums, so it is never materialized.
    """
    terms = (None, *SPEED_PREDICTORS, SPEED)
    pairs = list(combinations_with_replacement(terms, 2))

    def sum_alias(pair: tuple, fields: tuple[Field, ...]) -> str:
        return "_".join(
            [fields[0].column, "sum", *(f.column for f in pair if f in fields)]
        )

    def sum_by_tick(df: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
        is_valid = present(*EVENT_KEY) & all_of(
            col(f.column).between(*f.bounds) for f in fields
        )
        products = {
            sum_alias(pair, fields): " * ".join(
                ["1D", *(f.column for f in pair if f in fields)]
            )
            for pair in pairs
        }
        return (
            df.filter(is_valid)
            .select(*EVENT_KEY, *[field.column for field in fields])
            .distinct()
            .withColumns({field.column: _normalize(field) for field in fields})
            .groupBy(*EVENT_KEY)
            .agg(
                *[
                    expr(f"sum({product}) AS {alias}")
                    for alias, product in products.items()
                ]
            )
        )

    ticks_df = sum_by_tick(vehicle_df, (SPEED,)).join(
        sum_by_tick(weather_df, SPEED_PREDICTORS), [*EVENT_KEY]
    )
    totals = ticks_df.selectExpr(
        *[
            f"coalesce(sum({sum_alias(p, (SPEED,))} * {sum_alias(p, SPEED_PREDICTORS)}), 0)"
            for p in pairs
        ]
    ).first()
    moments = np.zeros((len(terms), len(terms)))
    moments[np.triu_indices(len(terms))] = totals
    moments += np.triu(moments, 1).T

    schema = "term string, coefficient double, examples bigint, rmse double"
    return create_literal_df(
        vehicle_df.sparkSession, schema, *_solve_least_squares(moments)
    )


def _solve_least_squares(moments: np.ndarray) -> list[tuple]:
    """Solve least squares from the Gram matrix of (1, normalized predictors, normalized speed)."""
    num_examples = int(moments[0, 0])
    if num_examples <= len(SPEED_PREDICTORS):
        return []
    means = moments[0, 1:] / num_examples
    covariance = moments[1:, 1:] / num_examples - np.outer(means, means)
    if np.linalg.eigvalsh(covariance[:-1, :-1])[0] < _SINGULARITY_TOLERANCE:
        return []

    slopes = np.linalg.solve(covariance[:-1, :-1], covariance[:-1, -1])
    residual_variance = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)
    rmse = math.sqrt(residual_variance) * _half_range(SPEED)

    fields = (*SPEED_PREDICTORS, SPEED)
    scales = np.array([_half_range(field) for field in fields])
    means = means * scales + [_midpoint(field) for field in fields]
    slopes = slopes * scales[-1] / scales[:-1]
    coefficients = [means[-1] - slopes @ means[:-1], *slopes]
    names = ["intercept", *(field.column for field in SPEED_PREDICTORS)]
    return [
        (name, float(value), num_examples, rmse)
        for name, value in zip(names, coefficients)
    ]


@query
def fit_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of precipitation, temperature and wind on speed, in original units."""
    return fit_speed(
        read_feed(spark, data_dir, VEHICLE), read_feed(spark, data_dir, WEATHER)
    )


def score_incident_risk(
    vehicle_df: DataFrame,
    weather_df: DataFrame,
    emergency_df: DataFrame,
    training_cutoff: datetime,
) -> DataFrame:
    """Train a logistic regression on ticks before ``training_cutoff`` and score the rest.

    The features are the tick's weather and speed, and whether the vehicle was stationary.
    """
    weather_aggs = [
        F.max(null_if_out_of_range(f.column, f.bounds)).alias(f.column)
        for f in RISK_FEATURES
    ]
    speeds_df = vehicle_df.groupBy(*EVENT_KEY).agg(
        F.max(null_if_out_of_range("speed", (0, 150))).alias("speed")
    )
    incidents_df = telemetry.ticks(telemetry.filter_incident_reports(emergency_df))
    ticks_df = (
        weather_df.groupBy(*EVENT_KEY)
        .agg(*weather_aggs)
        .filter(present("precipitation"))
        .join(speeds_df, list(EVENT_KEY))
        .join(incidents_df.withColumn("reported", lit(True)), list(EVENT_KEY), "left")
        .withColumn("had_incident", present("reported"))
    )
    ticks_df = materialize(ticks_df, "risk-ticks")

    features = [when(col("speed") < 1, 1.0).otherwise(0.0)]
    for field in (*RISK_FEATURES, SPEED):
        # Impute missing values with the range midpoint and clip outliers to the bounds.
        value = greatest(lit(-1.0), least(zeroifnull(_normalize(field)), lit(1.0)))
        half_steps = _FEATURE_STEPS.get(field.column, _DEFAULT_FEATURE_STEPS) / 2
        features.append(rint((value + 1) * half_steps) / half_steps - 1)

    training_df = ticks_df.filter(col("ts") < training_cutoff)
    intercept, weights = _fit_logistic(training_df, features, col("had_incident"))
    log_odds = sum(
        (value * weight for value, weight in zip(features, weights)), lit(intercept)
    )
    return ticks_df.filter(col("ts") >= training_cutoff).select(
        "device_id", "ts", "had_incident", (1 / (1 + exp(-log_odds))).alias("risk")
    )


def _fit_logistic(
    df: DataFrame, features: list[Column], label: Column
) -> tuple[float, list]:
    """Fit the intercept and weights on one weighted row per distinct feature vector and label.

    The L1 penalty is two standard errors, so a feature that may be noise gets zero weight.
    """
    grouped = df.groupBy(array(*features).alias("values"), label.alias("outcome"))
    counts_df, metrics = materialize_with_metrics(
        grouped.count(),
        "risk-combinations",
        examples=zeroifnull(F.sum("count")),
        positives=zeroifnull(F.sum(when(col("outcome"), col("count")))),
    )
    num_examples = metrics["examples"]
    num_positives = metrics["positives"]
    base_rate = (num_positives + 1) / (num_examples + 2)
    if num_positives in (0, num_examples):
        return math.log(base_rate / (1 - base_rate)), []

    penalty = 2 * math.sqrt(base_rate * (1 - base_rate) / num_examples)
    model = LogisticRegression(
        weightCol="count",
        regParam=penalty,
        elasticNetParam=1.0,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    ).fit(
        counts_df.select(
            array_to_vector(col("values")).alias("features"),
            col("outcome").cast("double").alias("label"),
            "count",
        )
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the risk model has not converged in {_MAX_ITERATIONS} iterations"
        )
    return model.intercept, model.coefficients.toArray().tolist()


@query
def predict_incident_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the incident probability for each tick at or after the training cutoff."""
    feed_dfs = [
        read_feed(spark, data_dir, feed) for feed in (VEHICLE, WEATHER, EMERGENCY)
    ]
    return score_incident_risk(*feed_dfs, TRAINING_CUTOFF)


def approaches(fixes_df: DataFrame) -> DataFrame:
    """Return each journey's pre-arrival fixes with the remaining ``km`` and ``actual_seconds``.

    Journeys are exploded into half-hour buckets for the join. They are over half an hour apart,
    so a fix matches at most one. Including the bucket in the join key reduces skew by device.
    """

    def half_hour_bucket(ts_col: str) -> Column:
        return clock.time_bucket(ts_col, telemetry.MAX_PAUSE_SECONDS)

    fixes_df = materialize(fixes_df, "fixes")
    buckets = explode(
        sequence(half_hour_bucket("start_ts"), half_hour_bucket("arrived_ts"))
    ).alias("half_hour")
    arrivals_df = telemetry.split_journeys(fixes_df).select(
        "device_id", "arrived_ts", buckets
    )
    return (
        fixes_df.withColumn("half_hour", half_hour_bucket("ts"))
        .join(arrivals_df, ["half_hour", "device_id"])
        .filter("ts < arrived_ts")
        .select(
            *EVENT_KEY,
            "arrived_ts",
            route.km_to_destination(col("latitude"), col("longitude")).alias("km"),
            clock.seconds_between("ts", "arrived_ts").alias("actual_seconds"),
        )
    )


def predict_arrival_times(
    vehicle_df: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Predict the remaining time for journeys that arrive at or after ``training_cutoff``.

    The model is the median pace of earlier journeys per log2 band of remaining distance, shrunk
    towards the overall median where a band has few examples. A position far beyond the route
    and earlier journeys is treated as a receiver fault and gets the median time.
    """
    km = col("km")
    pace = try_divide("actual_seconds", "km")
    examples_df = approaches(telemetry.fixes(vehicle_df)).withColumn(
        "band", floor(log2(1 + km))
    )
    examples_df = materialize(examples_df, "approaches")

    # Safe to collect: distances on Earth are under 2^15 km, giving at most 15 bands plus a total.
    stats_rows = (
        examples_df.filter((col("arrived_ts") < training_cutoff) & (km > 0))
        .rollup("band")
        .agg(
            count("*").alias("examples"),
            percentile_approx(pace, 0.5).alias("pace"),
            percentile_approx("actual_seconds", 0.5).alias("seconds"),
            percentile_approx(km, 0.95).alias("far_km"),
        )
        .collect()
    )
    stats_by_band = {row["band"]: row for row in stats_rows}
    prediction = km * _DEFAULT_SECONDS_PER_KM
    if overall_stats := stats_by_band.pop(None, None):
        is_fault = km > 2 * max(overall_stats["far_km"], route.APPROX_LENGTH_KM)
        prediction = when(is_fault, overall_stats["seconds"])
        for band, band_stats in stats_by_band.items():
            weight = band_stats["examples"] / (band_stats["examples"] + _PRIOR_EXAMPLES)
            smoothed_pace = (
                weight * band_stats["pace"] + (1 - weight) * overall_stats["pace"]
            )
            prediction = prediction.when(col("band") == band, km * smoothed_pace)
        prediction = prediction.otherwise(km * overall_stats["pace"])

    return examples_df.filter(col("arrived_ts") >= training_cutoff).select(
        "device_id", "ts", "actual_seconds", prediction.alias("predicted_seconds")
    )


@query
def predict_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the time to arrival per fix for journeys arriving at or after the training cutoff."""
    return predict_arrival_times(read_feed(spark, data_dir, VEHICLE), TRAINING_CUTOFF)
