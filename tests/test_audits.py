"""Test audits and reports on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from spokehouse.network.flows import daily_balances
from spokehouse.plans.enrichment import Dimensions
from spokehouse.quality.audits import measure_usage_inflation
from spokehouse.quality.feeds import rate_ages
from spokehouse.quality.trips import find_overlaps
from spokehouse.schemas import BIKES, RATE_SHEETS, RATES, TRIPS, USAGE, WEATHER
from spokehouse.settings import CITY
from tests.support import assert_rows, frame, trip, utc

DAY = date(2023, 1, 5)


@pytest.mark.usefixtures("many_partitions")
def test_find_overlaps_flags_all_trips_contained_in_longer_trip(spark):
    contained = [trip(n, f"{DAY} {n:02}:00") for n in range(2, 20)]
    adjacent = trip(20, f"{DAY} 20:00")
    other_bike = trip(21, f"{DAY} 03:00", bike_id="8")
    trips = [
        trip(1, f"{DAY} 01:00", duration_minutes=19 * 60),
        *contained,
        adjacent,
        other_bike,
    ]
    expected = [
        (n, "7", utc(f"{DAY} {n:02}:00"), 1, utc(f"{DAY} {n:02}:10"))
        for n in range(2, 20)
    ]
    assert_rows(find_overlaps(frame(spark, TRIPS, trips)), expected)


def test_rate_ages_attributes_only_priced_usage_to_rate_sheet(spark):
    saturday = date(2023, 1, 7)
    sunday = date(2023, 1, 8)
    dimensions = Dimensions(
        frame(
            spark, BIKES, [("7", "Acme", 100), ("7", "Acme", 200), ("8", "Acme", None)]
        ),
        frame(spark, RATES, [(saturday, "EUR", 25), (sunday, "EUR", None)]),
        frame(spark, WEATHER, [(saturday, CITY, None), (sunday, CITY, 3)]),
    )
    usage = [(saturday, 1, "Main", bike, int(bike)) for bike in "789"] + [
        (sunday, 1, "", "7", 5)
    ]
    friday_sheet = "06.01.2023 #5\nhead\nEMU|euro|1|EUR|25,000"
    sheets_df = frame(
        spark,
        RATE_SHEETS,
        [(1, saturday, None, friday_sheet), (2, sunday, None, friday_sheet)],
    )
    assert_rows(
        rate_ages(frame(spark, USAGE, usage), dimensions, sheets_df),
        [
            (saturday, 1, 7, 2, 17, date(2023, 1, 6), 1),
            (sunday, 0, 0, 1, 5, None, None),
        ],
    )


def test_usage_inflation_is_broken_down_by_cause(spark, stations):
    corrected_trip = trip(1, duration_minutes=7, landed_at=utc("2023-02-01"))
    trips_df = frame(
        spark, TRIPS, [trip(1), corrected_trip, trip(2, duration_minutes=3)]
    )
    inflation_df = measure_usage_inflation(trips_df, stations.union(stations))
    assert_rows(inflation_df, [(date(2023, 1, 1), 40, 10, 20, 10)])


def test_daily_balances_count_arrivals_on_trip_end_date(spark):
    overnight = trip(2, f"{DAY} 23:55", end_station_id="2")
    trips = [
        trip(1, end_station_id="2"),
        overnight,
        trip(3),
        trip(4, end_station_id="lost"),
    ]
    assert_rows(
        daily_balances(frame(spark, TRIPS, trips)),
        [
            (1, DAY, 2, 0, -2, -2),
            (2, DAY, 0, 1, 1, 1),
            (2, date(2023, 1, 6), 0, 1, 1, 2),
        ],
    )
