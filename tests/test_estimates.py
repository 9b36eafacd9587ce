"""Check that sketch-based reports stay within their documented error bounds."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from spokehouse.functions.dates import utc_month
from spokehouse.quality.trips import profile_columns
from spokehouse.reports.rides import QUANTILES, active_bikes, duration_quantiles
from spokehouse.schemas import TRIPS
from spokehouse.session import checkpoint
from tests.support import assert_rows, frame, collect_dicts, trip, collect_tuples, utc


@pytest.fixture(scope="module")
def trips() -> list[dict]:
    """Generate enough bike IDs and durations at one station to exceed each sketch's capacity."""
    rng, rows = random.Random(10), []
    for trip_id in range(90_000):
        start = utc("2023-01-01") + timedelta(minutes=rng.randrange(60 * 24 * 45))
        overrides = {
            "start_time": rng.choice([start] * 50 + [None]),
            "landed_at": start,
            "start_station_id": rng.choices([1, 2, 3, None], [900, 90, 1, 9])[0],
            "bike_id": rng.choice([str(rng.randrange(60_000))] * 20 + ["", None]),
            "bike_type": rng.choice(["electric", "electric", "", None]),
            "duration_minutes": rng.choice(
                [int(rng.lognormvariate(5, 2)) - 3] * 20 + [None]
            ),
            "rider_type": None,
        }
        rows.append(trip(trip_id, **overrides))
    return rows


@pytest.fixture(scope="module")
def trip_rows(spark, trips):
    return checkpoint(frame(spark, TRIPS, trips))


def test_active_bike_estimates_are_within_tolerance_and_ignore_duplicates(
    trips, trip_rows
):
    bikes = defaultdict(list)
    for row in trips:
        if None not in (row["start_time"], row["start_station_id"], row["bike_id"]):
            bikes[row["start_station_id"], row["start_time"].date()].append(
                row["bike_id"]
            )
    estimates = collect_tuples(active_bikes(trip_rows))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(ids) for key, ids in bikes.items()
    }
    for station, day, _, estimate in estimates:
        exact = len(
            {b for n in range(28) for b in bikes.get((station, day - timedelta(n)), [])}
        )
        assert estimate == (exact if exact < 8000 else pytest.approx(exact, rel=0.05))

    with_duplicates_df = active_bikes(trip_rows.union(trip_rows).repartition(5))
    assert_rows(
        with_duplicates_df.drop("n_trips"), [(*row[:2], row[3]) for row in estimates]
    )


def test_quantiles_are_observed_durations_within_rank_error(trips, trip_rows):
    groups = defaultdict(list)
    for row in trips:
        if row["start_station_id"] and (row["duration_minutes"] or 0) > 0:
            groups[row["start_station_id"], row["bike_type"]].append(
                row["duration_minutes"]
            )
    estimates = collect_dicts(duration_quantiles(trip_rows))
    assert len(estimates) == len(groups)
    for row in estimates:
        durations = np.array(groups[row["station_id"], row["bike_type"]])
        assert (
            row["n_trips"] == len(durations) and row["p50"] <= row["p90"] <= row["p99"]
        )
        for name, quantile in QUANTILES.items():
            assert row[name] in durations
            assert (durations < row[name]).mean() <= quantile + 0.005
            assert (durations <= row[name]).mean() >= quantile - 0.005


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(
    trips, trip_rows
):
    profile = collect_dicts(
        profile_columns(trip_rows, utc_month("landed_at").alias("month"))
    )
    assert len(profile) == 2 * len(TRIPS.columns)
    for row in profile:
        month_trips = [
            ride for ride in trips if ride["landed_at"].month == row["month"].month
        ]
        values = [ride[row["column_name"]] for ride in month_trips]
        assert (row["n_rows"], row["n_null"]) == (len(values), values.count(None))
        assert row["n_distinct"] == pytest.approx(len(set(values) - {None}), rel=0.05)
