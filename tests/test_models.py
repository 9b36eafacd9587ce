"""Evaluate models on held-out trips and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from spokehouse.functions.dates import start_of_day
from spokehouse.models.demand import HORIZON, forecast_demand, forecast_station_demand
from spokehouse.models.rides import (
    TRAIN_BEFORE,
    estimate_durations,
    predict_round_trip,
    predict_trip_minutes,
    round_trip_probabilities,
)
from spokehouse.models.station_types import cluster_station_profiles, cluster_stations
from spokehouse.plans.trips import dedup_trips
from spokehouse.schemas import TRIPS, WEATHER
from spokehouse.sources.snapshot import read_stored
from tests.support import (
    assert_same_table,
    run_reference_query,
    frame,
    sample_dir,
    trip,
    collect_tuples,
)

SCALES = ["sf0.001", "sf0.01"]


def check_forecast(spark, data_dir: str) -> float:
    demand = run_reference_query(data_dir, "station_demand").to_pandas()
    counts = {
        (station, day): n_trips
        for station, day, n_trips in demand.itertuples(index=False)
    }
    predictions = collect_tuples(forecast_station_demand(spark, data_dir))
    training_stations = {station for station, day in counts if day < HORIZON.first}
    assert sorted(row[:2] for row in predictions) == [
        (station, HORIZON.first + timedelta(n))
        for station in sorted(training_stations)
        for n in range(14)
    ]
    model_sse = baseline_sse = 0
    for station, day, actual, forecast in predictions:
        assert actual == counts.get((station, day), 0) and 0 <= forecast < np.inf
        same_weekday = HORIZON.first + timedelta((day - HORIZON.first).days % 7 - 7)
        model_sse += (forecast - actual) ** 2
        baseline_sse += (counts.get((station, same_weekday), 0) - actual) ** 2
    assert model_sse <= 0.8 * baseline_sse
    return model_sse / baseline_sse


def check_round_trips(spark, data_dir: str) -> float:
    labels = run_reference_query(data_dir, "round_trip_labels").to_pandas()
    predictions = predict_round_trip(spark, data_dir).toPandas().sort_values("trip_id")
    holdout = labels[~labels.is_training].sort_values("trip_id")
    assert list(predictions.trip_id) == list(holdout.trip_id)
    assert list(predictions.is_round_trip) == list(holdout.is_round_trip)
    assert predictions.probability.between(0, 1).all()
    n_pos = predictions.is_round_trip.sum()
    n_neg = (~predictions.is_round_trip).sum()
    auc = (
        predictions.probability.rank()[predictions.is_round_trip].mean()
        - (n_pos + 1) / 2
    ) / n_neg
    assert auc >= (0.72 if labels.is_training.sum() >= 20_000 else 0.62)
    return auc


def check_durations(spark, data_dir: str) -> float:
    labels = run_reference_query(data_dir, "duration_labels").to_pandas()
    predictions = predict_trip_minutes(spark, data_dir).toPandas()
    assert sorted(predictions.trip_id) == sorted(labels.trip_id[~labels.is_training])
    assert predictions.estimated_minutes.between(0, np.inf, inclusive="neither").all()
    eval_rows = predictions[predictions.duration_minutes > 0]
    training_median = labels.duration_minutes[labels.is_training].median()
    model_error, baseline_error = (
        np.log(estimate / eval_rows.duration_minutes).abs().mean()
        for estimate in (eval_rows.estimated_minutes, training_median)
    )
    assert (
        model_error
        <= (0.85 if labels.is_training.sum() >= 20_000 else 1) * baseline_error
    )
    return model_error / baseline_error


def check_station_types(spark, data_dir: str) -> float:
    departures = run_reference_query(data_dir, "departure_hours").to_pandas()
    counts = pd.crosstab(departures.station_id, departures.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    stations = (
        cluster_station_profiles(spark, data_dir).orderBy("station_id").toPandas()
    )
    assert list(zip(stations.station_id, stations.n_trips)) == list(
        counts.sum(axis=1).items()
    )
    assert set(stations.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[stations.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(stations.distance) == pytest.approx(
        distances[stations.index, stations.cluster]
    )
    assert list(stations.distance) == pytest.approx(distances.min(axis=1))
    unexplained_variance = (stations.distance**2).sum() / (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert unexplained_variance <= 0.7
    return unexplained_variance


ACCURACY_CHECKS = [
    check_forecast,
    check_round_trips,
    check_durations,
    check_station_types,
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("check", ACCURACY_CHECKS)
def test_model_outperforms_baseline(spark, check, scale):
    check(spark, sample_dir(scale))


def overwrite_column_from_day(trips_df, cutoff_date: date, column: str, value):
    is_on_or_after_cutoff = col("start_time") >= start_of_day(cutoff_date)
    return trips_df.withColumn(
        column, when(is_on_or_after_cutoff, value).otherwise(col(column))
    )


def test_forecast_ignores_trips_in_horizon(spark, odd_dir):
    trips_df = dedup_trips(spark, odd_dir)
    weather_df = read_stored(spark, odd_dir, WEATHER)
    modified_df = overwrite_column_from_day(
        trips_df, HORIZON.first, "start_station_id", 1
    )
    forecasts = [
        forecast_demand(df, weather_df).drop("actual_trips").toArrow()
        for df in (trips_df, modified_df)
    ]
    assert forecasts[0].num_rows == 6 * 14
    assert_same_table(*forecasts)


def test_round_trip_probabilities_ignore_holdout_end_stations(spark, odd_dir):
    trips_df = dedup_trips(spark, odd_dir)
    variants = [
        overwrite_column_from_day(trips_df, TRAIN_BEFORE, "end_station_id", end)
        for end in ("1", "2")
    ]
    predictions = [
        round_trip_probabilities(df).drop("is_round_trip").toArrow() for df in variants
    ]
    assert predictions[0].num_rows and not predictions[0]["probability"].null_count
    assert_same_table(*predictions)


def test_duration_estimates_ignore_holdout_durations(spark, odd_dir):
    trips_df = dedup_trips(spark, odd_dir)
    modified_df = overwrite_column_from_day(
        trips_df, TRAIN_BEFORE, "duration_minutes", 5000
    )
    estimates = [
        estimate_durations(df).drop("duration_minutes").toArrow()
        for df in (trips_df, modified_df)
    ]
    assert estimates[0].num_rows and not estimates[0]["estimated_minutes"].null_count
    assert_same_table(*estimates)


@pytest.mark.parametrize(
    "history", [[], [trip(1, "2022-12-30")]], ids=["none", "one trip"]
)
def test_models_handle_empty_or_minimal_training_data(spark, history):
    holdout_trip = trip(
        2, "2023-01-12", start_station_id=9, bike_type=None, rider_type="new"
    )
    trips_df = frame(spark, TRIPS, [*history, holdout_trip])
    ((_, _, probability),) = collect_tuples(round_trip_probabilities(trips_df))
    ((_, _, minutes),) = collect_tuples(estimate_durations(trips_df))
    forecasts = [
        row[3]
        for row in collect_tuples(forecast_demand(trips_df, WEATHER.empty(spark)))
    ]
    assert 0 <= probability <= 1 and 0 < minutes < np.inf
    assert len(forecasts) == 14 * len(history) and all(
        0 <= value <= 1 for value in forecasts
    )


@pytest.mark.parametrize("other_start", ["2023-01-05 10:00", "2023-01-05 11:00"])
def test_clustering_handles_fewer_profiles_than_clusters(spark, other_start):
    trips_df = frame(spark, TRIPS, [trip(1), trip(2, other_start, start_station_id=2)])
    assert cluster_stations(trips_df).isEmpty()
    assert [
        row[3] for row in collect_tuples(cluster_stations(trips_df, min_trips=1))
    ] == [0, 0]
