"""Test that streaming results are independent of arrival order, restarts and batch replays."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokehouse.plans.enrichment import Dimensions
from spokehouse.schemas import (
    ARRIVAL_COLUMNS,
    BIKES,
    PRICE_LINES,
    RATE_SHEETS,
    RATES,
    STATIONS,
    TRIPS,
    WEATHER,
    WEATHER_DOCS,
)
from spokehouse.settings import CITY
from spokehouse.sinks.table import ParquetTable
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.price_lists import write_price_lists
from spokehouse.sources.snapshot import read_input
from spokehouse.streaming.curated import curated_job
from spokehouse.streaming.dimensions import (
    BIKES_JOB,
    LIVE_WEATHER,
    RATES_JOB,
    WEATHER_JOB,
)
from spokehouse.streaming.job import Landing, StreamJob, batch_label
from spokehouse.streaming.trips import (
    LATE_TRIPS,
    TRIP_LOG_JOB,
    build_bike_sessions_job,
    build_station_hours_job,
)
from spokehouse.streaming.usage import (
    LIVE_ENRICHED,
    build_daily_usage_job,
    build_enriched_usage_job,
)
from tests.odd_snapshot import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_same_table,
    list_parquet_files,
    run_reference_query,
    frame,
    collect_dicts,
    trip,
    utc,
)

STREAM_INPUTS = {
    "stream_upsert_bikes": PRICE_LINES,
    "stream_upsert_rates": RATE_SHEETS,
    "stream_upsert_weather": WEATHER_DOCS,
    "stream_daily_usage": TRIPS,
    "stream_enriched_usage": TRIPS,
    "stream_dedup_trips": TRIPS,
    "stream_station_hours": TRIPS,
    "stream_bike_sessions": TRIPS,
}


@pytest.fixture
def warehouse(warehouse):
    """Use daily partitions, where a batch is most likely to miss a partition it should rewrite."""
    return replace(warehouse, period="day")


@pytest.fixture
def stream_jobs(spark, odd_dir) -> dict[str, StreamJob]:
    stations_df = read_input(spark, odd_dir, STATIONS)
    dimensions = Dimensions.of_snapshot(spark, odd_dir)
    return {
        "stream_upsert_bikes": BIKES_JOB,
        "stream_upsert_rates": RATES_JOB,
        "stream_upsert_weather": WEATHER_JOB,
        "stream_daily_usage": build_daily_usage_job(stations_df),
        "stream_enriched_usage": build_enriched_usage_job(stations_df, dimensions),
        "stream_dedup_trips": TRIP_LOG_JOB,
        "stream_station_hours": build_station_hours_job(),
        "stream_bike_sessions": build_bike_sessions_job(),
    }


def with_crash_after_writes(job: StreamJob) -> StreamJob:
    def process_batch_then_fail(*args) -> None:
        job.fold(*args)
        raise OSError("power cut")

    return replace(job, fold=process_batch_then_fail)


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_stream_matches_reference_after_out_of_order_input_restart_and_replay(
    spark, warehouse, odd_dir, stream_jobs, tmp_path, name
):
    job = stream_jobs[name]
    spec = STREAM_INPUTS[name]
    tables = generate_edge_case_tables()
    rows = tables[spec.name]
    landing_dir = tmp_path / "landing"
    random.Random(7).shuffle(rows)
    landing_dir.mkdir()
    landing = Landing(str(landing_dir))
    if job is WEATHER_JOB:
        existing_df = frame(
            spark, LIVE_WEATHER, [row[:3] for row in tables["stored_weather"]]
        )
        warehouse.table(LIVE_WEATHER).replace(existing_df)

    def write_input(half: int) -> None:
        if spec is PRICE_LINES:
            lines = [row for row in rows if (row[0] < "c") == half]
            write_price_lists(
                frame(spark, spec, lines), landing.folder, lines_per_part=30
            )
        else:
            pq.write_table(
                make_arrow_table(spec, rows[half::2]), landing_dir / f"{half}.parquet"
            )

    write_input(0)
    job.catch_up(warehouse, landing)
    write_input(1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        with_crash_after_writes(job).catch_up(warehouse, landing)
    files_before_replay = list_parquet_files(f"{warehouse.root}/tables")
    result_df = job.catch_up(warehouse, landing)

    assert list_parquet_files(f"{warehouse.root}/tables") == files_before_replay
    expected = run_reference_query(odd_dir, name)
    assert_same_table(result_df.toArrow(), expected)


@pytest.fixture
def fold(spark, warehouse):
    """Provide a helper that processes trips as one labelled batch and returns the job's table."""

    def process_batch(job: StreamJob, label: str, *trips: dict):
        job.fold(warehouse, frame(spark, TRIPS, trips), label)
        return warehouse.table(job.table).read()

    return process_batch


@pytest.mark.parametrize("max_ids", [0, 100], ids=["large batch", "small batch"])
def test_trip_log_is_append_only(warehouse, fold, monkeypatch, max_ids):
    monkeypatch.setattr("spokehouse.streaming.trips.MAX_BROADCAST_IDS", max_ids)
    fold(TRIP_LOG_JOB, "a", trip(1), trip(2), trip(3, None))
    path = warehouse.table(TRIP_LOG_JOB.table).path
    late_arrival = {"landed_at": utc("2030-01-01")}
    files_before = list_parquet_files(path)
    resent = [
        trip(1, **late_arrival),
        trip(3, None, **late_arrival),
        trip(1, duration_minutes=5),
    ]
    log_df = fold(TRIP_LOG_JOB, "b", *resent)
    assert set(files_before) < set(list_parquet_files(path))
    assert_rows(
        log_df.select("trip_id", "duration_minutes"),
        [(1, 10), (2, 10), (3, 10), (1, 5)],
    )


def test_stream_fails_to_resume_when_checkpoint_is_missing(warehouse, fold, tmp_path):
    fold(TRIP_LOG_JOB, batch_label(0), trip(1))
    with pytest.raises(RuntimeError, match="lost its position"):
        TRIP_LOG_JOB.catch_up(warehouse, Landing(str(tmp_path)))


def test_late_arriving_records_are_routed_to_late_trips_table(warehouse, fold):
    cutoff = utc("2023-01-06 11:00")
    on_time = trip(1, landed_at=cutoff)
    late = trip(2, landed_at=cutoff + timedelta.resolution)
    station_hours_df = fold(build_station_hours_job(), "a", on_time, late)
    assert_rows(station_hours_df, [(1, utc("2023-01-05 10:00"), 1, 10, 1)])
    assert_rows(warehouse.table(LATE_TRIPS).read(), [tuple(late.values())])


def test_late_arriving_trip_merges_sessions_across_partitions(fold):
    job = build_bike_sessions_job()
    day_minutes = 24 * 60
    fold(
        job,
        "a",
        trip(1, "2022-11-30", duration_minutes=62 * day_minutes),
        trip(2, "2023-02-01 00:30"),
    )
    sessions_df = fold(
        job, "b", trip(3, "2023-01-31 00:30", duration_minutes=day_minutes - 30)
    )
    assert_rows(
        sessions_df,
        [("7", utc("2022-11-30"), utc("2023-02-01 00:40"), 3, 63 * day_minutes - 20)],
    )


def test_correction_reassigns_minutes_after_crash_between_table_writes(
    spark, stations, fold, monkeypatch
):
    days = [date(2023, 1, 5), date(2023, 2, 5)]
    dimensions = Dimensions(
        frame(spark, BIKES, [("7", "Acme", 100), ("8", "Acme", 100)]),
        frame(spark, RATES, [(day, "EUR", 25) for day in days]),
        frame(spark, WEATHER, [(day, CITY, 3) for day in days]),
    )
    job = build_enriched_usage_job(stations, dimensions)
    late_arrival = {"landed_at": utc("2023-03-01")}
    fold(job, "a", trip(1), trip(2, "2023-02-05", bike_id="8"))
    corrections = [
        trip(1, "2023-02-05", duration_minutes=4, **late_arrival),
        trip(2, "2023-02-05", bike_id="8", duration_minutes=None, **late_arrival),
    ]
    original_replace = ParquetTable.replace

    def fail_on_enriched_write(table, *args):
        if table.spec is LIVE_ENRICHED:
            raise OSError("power cut")
        return original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(ParquetTable, "replace", fail_on_enriched_write)
        fold(job, "b", *corrections)
    enriched_df = fold(job, "b", *corrections).select(
        "date", "bike_id", "minutes_in_use"
    )
    assert_rows(enriched_df, [(days[1], "7", 4), (days[1], "8", None)])


def test_running_stream_picks_up_new_files(warehouse, stations, tmp_path):
    job = build_daily_usage_job(stations)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = job.start(
        warehouse, Landing(str(landing_dir)), every=timedelta(milliseconds=200)
    )
    try:
        for trip_id in (1, 2):
            pq.write_table(
                make_arrow_table(TRIPS, [trip(trip_id)]), landing_dir / "_arriving"
            )
            (landing_dir / "_arriving").rename(landing_dir / f"{trip_id}.parquet")
            # The first call may return on a directory listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(warehouse.table(job.table).read().select("minutes_in_use"), [(20,)])


@pytest.mark.parametrize("name", ["stream_enriched_usage", "stream_bike_sessions"])
def test_files_read_per_batch_do_not_increase_with_history(
    spark, stations, opened, name
):
    dimensions = Dimensions(
        *(frame(spark, spec, []) for spec in (BIKES, RATES, WEATHER))
    )
    job = build_bike_sessions_job()
    if name == "stream_enriched_usage":
        job = build_enriched_usage_job(stations, dimensions, ids_per_folder=2)

    def make_trip(day_offset: int, **overrides) -> dict:
        return trip(
            day_offset, f"{date(2022, 1, 1) + timedelta(day_offset)} 10:00", **overrides
        )

    def count_files_read(n_days: int) -> int:
        warehouse = Warehouse.scratch(spark, "day")
        job.fold(
            warehouse, frame(spark, TRIPS, map(make_trip, range(n_days))), "history"
        )
        opened.clear()
        batch = [
            make_trip(n_days),
            make_trip(1, duration_minutes=5, landed_at=utc("2030-01-01")),
        ]
        job.fold(warehouse, frame(spark, TRIPS, batch), "correction")
        return sum(map(len, opened.values()))

    assert 0 < count_files_read(4) == count_files_read(40) < 10


def test_late_arriving_dimensions_update_published_table(
    warehouse, stations, tmp_path, monkeypatch
):
    job = curated_job(stations)
    landing = Landing(str(tmp_path / "in"))
    day = date(2023, 1, 5)

    def write_inputs(batch_id: int, **inputs: list) -> None:
        for spec in ARRIVAL_COLUMNS:
            input_dir = tmp_path / "in" / spec.name
            input_dir.mkdir(parents=True, exist_ok=True)
            if spec.name in inputs:
                pq.write_table(
                    make_arrow_table(spec, inputs[spec.name]),
                    input_dir / f"{batch_id}.parquet",
                )

    def make_sheet(fetch_id: int, rate: int) -> tuple:
        return fetch_id, day, None, f"banner\nhead\nEMU|euro|1|EUR|{rate}"

    write_inputs(
        1,
        trips=[trip(1)],
        price_lines=[("b.txt", 2, "7,Acme,100")],
        rate_sheets=[make_sheet(5, 25)],
    )
    assert job.catch_up(warehouse, landing).isEmpty()

    weather_csv = f'name,datetime,temp,conditions,description\n"{CITY}",{day},3,,'
    write_inputs(
        2,
        weather_docs=[(1, "Austin", day, day, None, weather_csv)],
        rate_sheets=[make_sheet(4, 99)],
    )
    (initial_row,) = collect_dicts(job.catch_up(warehouse, landing))
    assert (initial_row["temperature"], initial_row["bike_price_czk"]) == (3, 2500)

    write_inputs(
        3, price_lines=[("a.txt", 2, "7,Older,1"), ("c.txt", 2, "7,Newer,200")]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("spokehouse.streaming.curated.enrich", None)
        job.catch_up(warehouse, landing)
    with pytest.raises(StreamingQueryException, match="power cut"):
        with_crash_after_writes(job).catch_up(warehouse, landing)
    files_before_replay = list_parquet_files(f"{warehouse.root}/tables")
    (updated_row,) = collect_dicts(job.catch_up(warehouse, landing))
    assert list_parquet_files(f"{warehouse.root}/tables") == files_before_replay
    assert (updated_row["manufacturer"], updated_row["bike_price_czk"]) == (
        "Newer",
        5000,
    )
    assert (
        initial_row["created_at"]
        == updated_row["created_at"]
        < updated_row["updated_at"]
    )
    assert_rows(warehouse.table(BIKES).read().select("price_eur"), [(200,)])
