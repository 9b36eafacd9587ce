"""Test graph jobs against exact solutions on small graphs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokehouse.network.stations import (
    find_catchments,
    find_districts,
    rank_stations,
    travel_times,
)
from spokehouse.schemas import TRIPS
from tests.support import assert_rows, frame, collect_dicts, trip

EDGE_CASE_ROUTES = [(None, 1), (1, None), (1, "2.0"), (500, 500)]


@pytest.fixture
def rides(spark):
    """Build trips from ``(start, end[, minutes])`` tuples, plus invalid routes and a self-loop."""

    def build_trips(routes):
        trips = [
            trip(
                trip_id,
                start_station_id=start,
                end_station_id=None if end is None else str(end),
                duration_minutes=minutes[0] if minutes else 1,
            )
            for trip_id, (start, end, *minutes) in enumerate(
                [*routes, *EDGE_CASE_ROUTES]
            )
        ]
        return frame(spark, TRIPS, trips)

    return build_trips


def test_pagerank_converges_to_exact_solution(rides):
    rng, n_stations = random.Random(8), 30
    routes = [
        (rng.randrange(20), rng.choice([0, 0, rng.randrange(26)])) for _ in range(300)
    ]
    routes = [route for route in routes if route[0] != route[1]]
    routes += [(0, n) for n in range(1, 26)] + [(26, 27), (27, 26), (28, 26), (29, 0)]
    weights = np.zeros((n_stations, n_stations))
    for route in routes:
        weights[route] += 1
    arrivals = weights.sum(axis=0)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    teleport = np.full(n_stations, 0.15 / n_stations)
    expected_scores = np.linalg.solve(
        np.eye(n_stations) - 0.85 * transition_matrix, teleport
    )

    ranked = rank_stations(rides(routes)).orderBy("station_id").toPandas()
    assert list(ranked.n_arrivals) == list(arrivals)
    assert list(ranked.score) == pytest.approx(expected_scores, rel=1e-4)
    assert ranked.score.sum() == pytest.approx(1)


def test_catchments_follow_long_chains_and_cycles(rides):
    chain = [(n, n + 1) for n in range(1, 40)]
    cycle = [(100 + n, 100 + (n + 1) % 21) for n in range(21)] + [(50, 110)]
    expected = [(start, end, 1, 40) for start, end in chain] + [(40, None, 1, 40)]
    expected += [(start, end, 50, 22) for start, end in cycle]
    assert_rows(find_catchments(rides([*chain, *cycle, (1, 100)])), expected)


def test_travel_times_use_shortest_multi_hop_path(rides):
    routes = [(n, n + 1, minutes) for n in range(1, 12) for minutes in (2, 9)]
    routes += [(1, 12, 23), (1, 13, 0), (20, 1, 5)]
    assert_rows(
        travel_times(rides(routes)), [(n, 1, 2 * (n - 1)) for n in range(1, 13)]
    )


def test_find_districts_recovers_planted_communities(rides):
    rng = random.Random(9)
    communities = [range(first, first + 12) for first in (10, 30, 50, 70)]
    routes = [
        tuple(rng.sample(members, 2)) for members in communities for _ in range(150)
    ]
    routes += [
        tuple(map(rng.choice, rng.sample(communities, 2))) for _ in range(60)
    ] + [(90, 91)]
    stations = collect_dicts(find_districts(rides(routes)))

    districts = defaultdict(set)
    assignments = {row["station_id"]: row["district_id"] for row in stations}
    for station, district in assignments.items():
        districts[district].add(station)
    assert districts == {
        min(members): set(members) for members in [*communities, (90, 91), (500,)]
    }
    departures = Counter(start for start, _ in routes)
    intra_district = Counter(
        start for start, end in routes if assignments[start] == assignments[end]
    )
    for row in stations:
        station = row["station_id"]
        size = len(districts[row["district_id"]])
        counts = (row["n_stations"], row["n_departures"], row["n_within"])
        assert counts == (size, departures[station], intra_district[station])


def test_graph_jobs_handle_no_one_way_trips(rides):
    assert rank_stations(rides([])).isEmpty()
    assert_rows(find_districts(rides([])), [(500, 500, 1, 0, 0)])
    assert find_districts(rides([]).limit(0)).isEmpty()
