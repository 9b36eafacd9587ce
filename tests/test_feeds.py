"""Tests for backfilling missing dates from feeds. No test opens a network connection."""

import io
import time
import urllib.error
import urllib.request
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from spokehouse.plans import catch_up
from spokehouse.plans.catch_up import fetch_live_feeds, missing_weather_spans
from spokehouse.schemas import RATES, WEATHER
from spokehouse.settings import CITY, DayRange
from tests.odd_snapshot import write_snapshot
from tests.support import (
    assert_rows,
    run_reference_query,
    frame,
    collect_dicts,
    sample_dir,
    utc,
)

# Dummy key for tests.
API_KEY = "made-up-key"
THEN, NOW = utc("2023-01-01"), utc("2024-01-01")


def day(day_of_month: int) -> date:
    return date(2023, 1, day_of_month)


def status(code: int) -> urllib.error.HTTPError:
    url = f"https://feed.example/?key={API_KEY}"
    return urllib.error.HTTPError(url, code, f"bad {API_KEY}", None, None)


class FakeService:
    """Test double that returns queued responses in order and records URLs and sleep durations."""

    def __init__(self):
        self.replies = []
        self.addresses = []
        self.waits = []

    def open(self, url, timeout):
        self.addresses.append(url)
        response = self.replies.pop(0)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(response.encode())


@pytest.fixture
def service(monkeypatch):
    fake = FakeService()
    monkeypatch.setattr(urllib.request, "urlopen", fake.open)
    monkeypatch.setattr(time, "sleep", fake.waits.append)
    return fake


def test_missing_span_covers_full_range_when_location_has_no_weather(spark):
    locations_df = frame(
        spark, "place string, city string", [("Brno", "Brno, Czechia")]
    )
    spans_df = missing_weather_spans(
        frame(spark, WEATHER, []), locations_df, DayRange(day(1), day(3))
    )
    assert_rows(spans_df, [("Brno", "Brno, Czechia", day(1), day(3))])


def test_archived_feed_requests_match_missing_dates(spark):
    data_dir = sample_dir("sf0.01")
    requests = collect_dicts(fetch_live_feeds(spark, data_dir))
    requested_days = [
        {"place": row["place"], "date": row["first_day"] + timedelta(offset)}
        for row in requests
        for offset in range((row["last_day"] - row["first_day"]).days + 1)
    ]
    missing_days = run_reference_query(data_dir, "missing_feed_days").to_pylist()
    assert sorted(requested_days, key=str) == sorted(missing_days, key=str)
    assert {row["feed"] for row in requests if row["answered"]} == {"rates", "weather"}


def test_backfills_gaps_from_all_archived_documents(
    spark, warehouse, tmp_path, monkeypatch
):
    # The archived responses are synthetic test data.
    def make_doc(fetch_id: int, city: str, day_of_month: int) -> tuple:
        body = f'name,datetime,temp,conditions,description\n"{city}",{day(day_of_month)},{fetch_id},,'
        return (
            fetch_id,
            city.split(",")[0],
            day(day_of_month),
            day(day_of_month),
            THEN,
            body,
        )

    tables = {
        "weather_docs": [
            make_doc(1, CITY, 1),
            make_doc(2, CITY, 2),
            make_doc(3, CITY, 2),
            make_doc(4, "Brno", 1),
        ],
        "rate_sheets": [
            (1, day(1), THEN, "banner\nhead\nEMU|euro|1|EUR|25,000"),
            (2, day(1)),
        ],
        "stored_weather": [(day(1), "Brno", 9, THEN, THEN)],
    }
    warehouse.table(WEATHER).replace(frame(spark, WEATHER, tables["stored_weather"]))
    monkeypatch.setattr(catch_up, "working_copy", lambda *_: warehouse)
    requests_df = fetch_live_feeds(
        spark, write_snapshot(tmp_path, tables), days=DayRange(day(1), day(2))
    )
    assert_rows(
        warehouse.table(WEATHER).read().select("city", "date", "temperature"),
        [(CITY, day(1), 1), (CITY, day(2), 3), ("Brno", day(1), 9)],
    )
    assert_rows(warehouse.table(RATES).read().select("date", "rate"), [(day(1), 25)])
    assert_rows(
        requests_df.select("place", F.day("first_day"), "answered"),
        [(None, 1, True), (None, 2, False), ("Austin", 1, True), ("Brno", 2, False)],
    )
