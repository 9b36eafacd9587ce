"""Check the error bounds of approximate jobs against exact results on the sample snapshots."""

import numpy as np
import pytest

from spokehouse import jobs
from tests.support import run_reference_query, collect_dicts, sample_dir


@pytest.fixture(params=["sf0.001", "sf0.1"])
def data_dir(request):
    return sample_dir(request.param)


def pair_with_reference_rows(
    spark, data_dir: str, job, query_name: str, *key: str
) -> list[tuple[dict, dict]]:
    """Pair each job output row with the reference query row that has the same key."""
    results = (
        collect_dicts(job(spark, data_dir)),
        run_reference_query(data_dir, query_name).to_pylist(),
    )
    actual, expected = (
        {tuple(row[name] for name in key): row for row in rows} for rows in results
    )
    assert actual.keys() == expected.keys() and len(actual) == len(results[0])
    return [(row, expected[row_key]) for row_key, row in actual.items()]


def test_active_bikes(spark, data_dir):
    job = jobs.approx_active_bikes
    key = ("station_id", "date")
    for row, exact in pair_with_reference_rows(
        spark, data_dir, job, "exact_active_bikes", *key
    ):
        assert row["n_trips"] == exact["n_trips"]
        assert abs(row["bikes_28d"] - exact["bikes_28d"]) <= 0.05 * exact["bikes_28d"]


def test_duration_quantiles(spark, data_dir):
    job = jobs.approx_duration_quantiles
    key = ("station_id", "bike_type")
    for row, group in pair_with_reference_rows(
        spark, data_dir, job, "ride_durations", *key
    ):
        durations = np.array(group["durations"])
        assert row["n_trips"] == len(durations)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in durations
            assert (durations < row[name]).mean() <= quantile + 0.005
            assert (durations <= row[name]).mean() >= quantile - 0.005


def test_trip_profile(spark, data_dir):
    job = jobs.approx_trip_profile
    key = ("month", "column_name")
    for row, exact in pair_with_reference_rows(
        spark, data_dir, job, "exact_trip_profile", *key
    ):
        assert row == {
            **exact,
            "n_distinct": pytest.approx(exact["n_distinct"], rel=0.05),
        }


def test_station_rank(spark, data_dir):
    rows = collect_dicts(jobs.station_rank(spark, data_dir))
    station_index = {row["station_id"]: i for i, row in enumerate(rows)}
    weights = np.zeros((len(rows), len(rows)))
    for flow in run_reference_query(data_dir, "station_flows").to_pylist():
        origin = flow["from_station_id"]
        destination = flow["to_station_id"]
        if origin != destination:
            weights[station_index[origin], station_index[destination]] = flow["n_trips"]
    assert [row["n_arrivals"] for row in rows] == list(weights.sum(axis=0))
    weights[weights.sum(axis=1) == 0] = 1
    coefficients = (
        np.eye(len(rows)) - 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    )
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(rows), 0.15 / len(rows))
    )
    assert [row["score"] for row in rows] == pytest.approx(expected_scores, rel=1e-4)
