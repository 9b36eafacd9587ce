"""Test the refresh pipeline against hand-computed results and under injected failures."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from spokehouse.cli import main
from spokehouse.plans.loads import STAGED_WEATHER, Load
from spokehouse.plans.refresh import Locations, refresh, restore_snapshot
from spokehouse.plans.refresh_new import refresh_new_input
from spokehouse.plans.run_log import RETRY_AT_ONCE, RunLog, TaskFailed
from spokehouse.quality.lineage import trace_published
from spokehouse.schemas import (
    AUDIT_COLUMNS,
    BIKES,
    LOADED_TABLES,
    TRIPS,
    USAGE,
    USAGE_ENRICHED,
    WEATHER,
)
from spokehouse.settings import CITY
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.snapshot import RawInputs
from tests.odd_snapshot import write_snapshot
from tests.support import (
    assert_rows,
    assert_same_table,
    list_parquet_files,
    run_reference_query,
    frame,
    trip,
    collect_tuples,
    utc,
)

DAY = date(2023, 1, 5)
THEN = utc("2023-01-01")
NOW = utc("2024-03-05 02:00")
LATER = utc("2024-03-05 02:05")
CURATED_ROW = (DAY, 1, "Main", "7", 25, Decimal("-0.8"), "Acme", 15859)
STORED_USAGE_ROW = (DAY, 1, "Old name", "7", 999, THEN, THEN)


@pytest.fixture
def snapshot(tmp_path):
    price_list = [
        "header",
        "7,Other,100",
        "7;Acme|654,89119213775447",
        "8,Acme,200",
        ",Nobody,1",
    ]
    weather_csv = (
        f'name,datetime,temp,conditions,description\n"{CITY}",2023-01-05,-0.8,Rain,Wet'
    )
    tables = {
        "trips": [
            trip(1),
            trip(2, "2023-01-05 23:50", duration_minutes=15),
            trip(3, end_station_id="2"),
            trip(4, bike_id=None),
            trip(5, bike_id="8"),
            trip(6, bike_id="8", start_station_name="Renamed"),
        ],
        "stations": [(1, "Main", "active")],
        "price_lines": [("a.txt", *line, THEN) for line in enumerate(price_list, 1)],
        "rate_sheets": [(1, DAY, THEN, "04.01.2023 #3\nhead\nEMU|euro|1|EUR|24,217")],
        "weather_docs": [(1, "Austin", DAY, DAY, THEN, weather_csv)],
        "stored_usage": [STORED_USAGE_ROW],
    }
    return write_snapshot(tmp_path, tables)


@pytest.fixture
def system(spark, snapshot):
    return restore_snapshot(spark, snapshot)


def test_refresh_publishes_tables_reports_counts_and_stores_rejected_rows(system):
    warehouse, locations = system
    reports = refresh(warehouse, locations, NOW, retry=RETRY_AT_ONCE)
    assert reports == {
        "bikes": (3, 0),
        "rates": (1, 0),
        "weather": (1, 0),
        "usage": (4, 2),
        "usage_enriched": (1, 0),
    }
    assert_rows(warehouse.table(USAGE_ENRICHED).read(), [(*CURATED_ROW, NOW, NOW)])
    assert_rows(
        warehouse.table(USAGE).read(),
        [(DAY, 1, "Main", "7", 25, THEN, NOW), (DAY, 1, "Main", None, 10, NOW, NOW)],
    )
    assert_rows(
        warehouse.rejected(USAGE).read().select("station_name"),
        [("Main",), ("Renamed",)],
    )
    assert_rows(
        warehouse.staging(STAGED_WEATHER).read().select("description"), [("Wet",)]
    )
    lineage = ("a.txt", 3, 1, 1, 2, utc("2023-01-06"))
    assert_rows(
        trace_published(warehouse),
        [(DAY, 1, "7", 25, Decimal("-0.8"), 15859, *lineage)],
    )


def test_refresh_with_daily_partitions_matches_reference(spark, odd_dir):
    monthly, locations = restore_snapshot(spark, odd_dir)
    daily = Warehouse.scratch(spark, period="day")
    for spec in LOADED_TABLES:
        daily.table(spec).replace(monthly.table(spec).read())
    refresh(daily, locations, NOW, retry=RETRY_AT_ONCE)
    queries = {
        WEATHER: "load_weather",
        USAGE: "load_usage",
        USAGE_ENRICHED: "full_refresh",
    }
    for spec, query in queries.items():
        assert_same_table(
            daily.table(spec).read().toArrow(), run_reference_query(odd_dir, query)
        )


def test_failed_merge_aborts_run_and_restart_resumes_without_inputs(
    system, monkeypatch
):
    warehouse, locations = system
    original_merge, attempts = Load.merge, Counter()

    def fail_on_usage_merge(load, *args):
        attempts[load.target.name] += 1
        if load.target is USAGE:
            raise OSError("storage is down")
        return original_merge(load, *args)

    with monkeypatch.context() as patch, pytest.raises(TaskFailed, match="merge_usage"):
        patch.setattr(Load, "merge", fail_on_usage_merge)
        refresh(warehouse, locations, NOW, run_id="run", retry=RETRY_AT_ONCE)
    assert attempts == {"bikes": 1, "rates": 1, "weather": 1, "usage": 3}
    assert_rows(warehouse.table(USAGE).read(), [STORED_USAGE_ROW])
    assert warehouse.staging(USAGE_ENRICHED).read().isEmpty()

    missing = Locations(*["/nowhere"] * 5)
    assert refresh(warehouse, missing, LATER, run_id="run", retry=RETRY_AT_ONCE)[
        "bikes"
    ] == (3, 0)
    assert_rows(warehouse.table(BIKES).read().select("updated_at"), [(NOW,)] * 3)
    assert_rows(warehouse.table(USAGE_ENRICHED).read(), [(*CURATED_ROW, LATER, LATER)])


def test_crash_between_merge_and_run_log_write_creates_no_duplicates(
    system, monkeypatch
):
    warehouse, locations = system
    original_record = RunLog.record

    def fail_on_merge_task(run_log, task, n_rows):
        if task.startswith("merge"):
            raise OSError("power cut")
        original_record(run_log, task, n_rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(RunLog, "record", fail_on_merge_task)
        refresh(warehouse, locations, NOW, run_id="run", retry=RETRY_AT_ONCE)
    refresh(warehouse, locations, LATER, run_id="run", retry=RETRY_AT_ONCE)
    for spec in (BIKES, USAGE):
        null_bike_id_df = warehouse.table(spec).read().filter("bike_id IS NULL")
        assert collect_tuples(null_bike_id_df.select("created_at")) == [(NOW,)]


def test_task_that_succeeds_on_retry_is_recorded_once(warehouse):
    divisors = iter([0, 0, 1])
    assert (
        RunLog(warehouse, "run", RETRY_AT_ONCE).once(
            "task", lambda: 7 // next(divisors)
        )
        == 7
    )
    assert RunLog(warehouse, "run", RETRY_AT_ONCE).once("task", lambda: 8) == 7


def test_run_log_rejects_path_traversal_in_run_id(warehouse):
    with pytest.raises(ValueError, match="run id"):
        RunLog(warehouse, "../tables")


def test_cli_forwards_arguments_to_refresh(system, capsys):
    warehouse, locations = system
    input_args = [
        f"--{name.replace('_', '-')}={path}" for name, path in vars(locations).items()
    ]
    options = [
        "--now=2024-03-05T02:00",
        "--retries=0",
        "--last-day=2023-01-04",
        "--period=month",
    ]
    main(["refresh", f"--warehouse={warehouse.root}", *input_args, *options])
    reports = json.loads(capsys.readouterr().out)
    staged_counts = {table: counts["n_staged"] for table, counts in reports.items()}
    assert staged_counts == {
        "bikes": 3,
        "rates": 0,
        "weather": 0,
        "usage": 4,
        "usage_enriched": 0,
    }
    assert_rows(warehouse.table(BIKES).read().select("created_at"), [(NOW,)] * 3)


def test_incremental_refresh_processes_only_new_input(
    spark, warehouse, snapshot, opened
):
    raw_inputs = RawInputs.of_snapshot(spark, snapshot)
    december_row = (date(2022, 12, 24), *STORED_USAGE_ROW[1:])
    warehouse.table(USAGE).replace(frame(spark, USAGE, [december_row]))
    refresh_new_input(warehouse, raw_inputs, NOW, retry=RETRY_AT_ONCE)
    files_before = list_parquet_files(f"{warehouse.root}/tables")
    main(
        [
            "refresh-new",
            f"--warehouse={warehouse.root}",
            f"--inputs={snapshot}",
            "--period=month",
        ]
    )
    assert list_parquet_files(f"{warehouse.root}/tables") == files_before

    opened.clear()
    remaining_trips_df = frame(spark, TRIPS, [trip(7, duration_minutes=5)])
    updated_inputs = replace(
        raw_inputs, trips=raw_inputs.trips.union(remaining_trips_df)
    )
    reports = refresh_new_input(warehouse, updated_inputs, LATER, retry=RETRY_AT_ONCE)
    assert list(reports) == ["usage", "usage_enriched"]
    assert not any("2022-12" in file for file in opened["usage"])
    curated_df = warehouse.table(USAGE_ENRICHED).read()
    assert_rows(curated_df.select("minutes_in_use", *AUDIT_COLUMNS), [(30, NOW, LATER)])
