"""Test the side effects of batch jobs: what they write, skip and leave unchanged."""

from datetime import date
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spokehouse.plans.backfill import backfill, enriched_history, rejected_history
from spokehouse.plans.enrichment import ENRICHED, Dimensions, enrich
from spokehouse.plans.exports import export_months, export_sorted
from spokehouse.plans.incremental import update_usage, usage_by_day
from spokehouse.plans.maintenance import PURGED_USAGE, purge_usage
from spokehouse.plans.republish import CURRENT_ENRICHED, update_enriched
from spokehouse.plans.run_log import RETRY_AT_ONCE, RunLog
from spokehouse.plans.statements import rebuild_from_sql
from spokehouse.plans.usage import DAILY_USAGE, sum_daily_usage
from spokehouse.quality.prices import QUARANTINED_LINES, build_validated_bikes
from spokehouse.quality.trips import (
    CLEAN_TRIPS,
    QUARANTINED_TRIPS,
    InvalidEndStation,
    screen_trips,
)
from spokehouse.schemas import (
    BIKES,
    PRICE_LINES,
    RATES,
    TRIPS,
    USAGE,
    WEATHER,
    SchemaMismatch,
)
from spokehouse.settings import CITY, PriceBounds, UsageRules
from spokehouse.sinks.table import ParquetTable
from spokehouse.sources.snapshot import RawInputs
from tests.support import (
    assert_rows,
    assert_same_table,
    list_parquet_files,
    run_reference_query,
    frame,
    collect_dicts,
    trip,
    collect_tuples,
    utc,
)

FIRST = utc("2024-03-05 02:00")
SECOND = utc("2024-03-05 03:00")


def day(number: int) -> date:
    return date(2023, 1, number)


def read_rows_in_file_order(directory, *columns: str) -> list[tuple]:
    tables = [
        pq.ParquetFile(file).read(columns) for file in list_parquet_files(directory)
    ]
    return [
        tuple(row[name] for name in columns)
        for table in tables
        for row in table.to_pylist()
    ]


def test_daily_usage_applies_custom_rules(spark, stations):
    overrides = {"start_station_id": 3, "end_station_id": "3", "bike_type": "classic"}
    trips = [
        trip(1, "2023-01-05 00:00", **overrides),
        trip(2, "2023-01-04 23:59:59.999999", **overrides),
        trip(3),
    ]
    rules = UsageRules(status="closed", bike_type="classic", since=day(5))
    usage_df = sum_daily_usage(
        frame(spark, TRIPS, trips), stations.union(stations), rules
    )
    assert_rows(usage_df, [(day(5), 3, "Main", "7", 20)])


def test_enrichment_uses_configured_currency_and_city(spark):
    dimensions = Dimensions(
        frame(spark, BIKES, [("7", "Acme", 100)]),
        frame(
            spark,
            RATES,
            [(day(5), "EUR", 25), (day(5), "USD", 22), (day(6), "USD", 23)],
        ),
        frame(spark, WEATHER, [(day(5), "Brno", 3), (day(5), "Oslo", -9)]),
        currency="USD",
        city="Brno",
    )
    usage_df = frame(spark, DAILY_USAGE, [(day(n), 1, "Main", "7", 10) for n in (5, 6)])
    assert_rows(
        enrich(usage_df, dimensions), [(day(5), 1, "Main", "7", 10, 3, "Acme", 2200)]
    )


@pytest.fixture
def deliveries(spark):
    """Return three days of trips, plus late arrivals that land exactly at the cutoff.

    Only one of the late arrivals counts as usage.
    """
    late = {"landed_at": utc("2023-02-01")}
    trips = [trip(n, f"2023-01-0{n} 10:00") for n in (1, 2, 3)]
    trips.append(trip(4, "2023-01-01 23:59", **late))
    trips.append(trip(5, "2023-01-03", bike_type="classic", **late))
    return frame(spark, TRIPS, [*trips, trip(6, None, **late)])


def test_incremental_update_rewrites_only_affected_partitions(
    warehouse, deliveries, stations
):
    table = usage_by_day(warehouse)
    update_usage(
        warehouse, deliveries, stations, FIRST, landed_before=utc("2023-02-01")
    )
    unaffected_files = list_parquet_files(f"{table.path}/date=2023-01-02")

    assert update_usage(warehouse, deliveries, stations, SECOND) == [day(1), day(3)]
    assert update_usage(warehouse, deliveries, stations, utc("2025-01-01")) == []
    assert list_parquet_files(f"{table.path}/date=2023-01-02") == unaffected_files
    assert_rows(
        table.read().select("date", "minutes_in_use", "updated_at"),
        [(day(1), 20, SECOND), (day(2), 10, FIRST), (day(3), 10, SECOND)],
    )


def test_incremental_update_is_idempotent_after_checkpoint_loss(
    warehouse, deliveries, stations, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr("spokehouse.plans.incremental.save_positions", lambda *args: 0)
        update_usage(warehouse, deliveries, stations, FIRST)
    rows_before = collect_tuples(usage_by_day(warehouse).read())
    assert update_usage(warehouse, deliveries, stations, FIRST) == [
        day(1),
        day(2),
        day(3),
    ]
    assert_rows(usage_by_day(warehouse).read(), rows_before)


def test_partially_landed_batch_loses_no_trips(spark, warehouse, stations):
    batch = [trip(1, "2023-01-04"), trip(2, "2023-01-05")]
    later_trip = trip(3, "2023-01-06", landed_at=utc("2023-01-07"))
    update_usage(warehouse, frame(spark, TRIPS, batch[:1]), stations, FIRST)
    trips_df = frame(spark, TRIPS, [*batch, later_trip])
    assert update_usage(warehouse, trips_df, stations, SECOND) == [
        day(4),
        day(5),
        day(6),
    ]
    assert update_usage(warehouse, trips_df, stations, SECOND) == []
    stored_df = usage_by_day(warehouse).read().drop("updated_at")
    assert_rows(stored_df, collect_tuples(sum_daily_usage(trips_df, stations)))


def test_update_enriched_recomputes_only_partitions_with_changed_inputs(
    spark, warehouse, opened
):
    days = [date(2023, month, 1) for month in range(1, 6)]
    usage_table = warehouse.table(USAGE)
    usage_rows = [(d, 1, "Main", str(d.month), 10) for d in days]
    usage_table.replace(
        frame(spark, USAGE, [*usage_rows, (None, 1, "Main", "undated", 10)])
    )
    tables = {
        BIKES: [(str(d.month), "Acme", 100) for d in days],
        RATES: [(d, "EUR", 25) for d in days],
        WEATHER: [(d, CITY, None) for d in days],
    }

    def run_update(now) -> list[str]:
        dimension_dfs = (frame(spark, spec, rows) for spec, rows in tables.items())
        return update_enriched(warehouse, usage_table, Dimensions(*dimension_dfs), now)

    assert len(run_update(FIRST)) == 5 and run_update(SECOND) == []
    opened.clear()
    tables[RATES][2] = (days[2], "EUR", 30)
    assert run_update(SECOND) == ["2023-03-01"]
    assert {file.split("/")[-2] for file in opened["usage"]} == {"month=2023-03-01"}
    tables[BIKES].append(("undated", "Acme", 100))
    assert run_update(SECOND) == []

    usage_table.replace(
        frame(spark, USAGE, [(days[0], 1, "Main", "1", 11)]), ["2023-01-01"]
    )
    tables[BIKES][1] = ("2", "Acme", 200)
    del tables[WEATHER][3]
    assert run_update(SECOND) == ["2023-01-01", "2023-02-01", "2023-04-01"]
    enriched_df = warehouse.table(CURRENT_ENRICHED).read()
    assert_rows(
        enriched_df.select("minutes_in_use", "bike_price_czk", "updated_at"),
        [(11, 2500, SECOND), (10, 5000, SECOND), (10, 3000, SECOND), (10, 2500, FIRST)],
    )


def test_backfill_resumes_and_can_overwrite_single_month(
    spark, warehouse, odd_dir, monkeypatch
):
    raw = RawInputs.of_snapshot(spark, odd_dir)
    history = enriched_history(warehouse)
    original_record = RunLog.record

    def record_until_2023(run_log, task, n_rows=None):
        if task.startswith("month_2023"):
            raise OSError("power cut")
        original_record(run_log, task, n_rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(RunLog, "record", record_until_2023)
        backfill(warehouse, raw, "run", months_per_step=1, retry=RETRY_AT_ONCE)
    december_files = list_parquet_files(f"{history.path}/month=2022-12-01")

    assert backfill(warehouse, raw, "run", retry=RETRY_AT_ONCE) == [
        "2023-01-01",
        "2023-02-01",
    ]
    assert backfill(warehouse, raw, "again", months=[day(9)], retry=RETRY_AT_ONCE) == [
        "2023-01-01"
    ]
    assert list_parquet_files(f"{history.path}/month=2022-12-01") == december_files
    expected_enriched = run_reference_query(odd_dir, "backfill_enriched")
    assert_same_table(history.read().toArrow(), expected_enriched)
    expected_rejected = run_reference_query(odd_dir, "rejected_usage")
    assert_same_table(rejected_history(warehouse).read().toArrow(), expected_rejected)


@pytest.mark.usefixtures("many_partitions")
def test_sorted_export_is_globally_ordered_across_files(spark, tmp_path):
    texts = [
        None,
        "10",
        "9",
        "Z",
        *["a"] * 300,
        *(f"b{n:03}" for n in range(300)),
        "￮",
        "😀",
    ]
    df = frame(spark, "text string", [(text,) for text in reversed(texts)]).repartition(
        8
    )
    numbered_df = export_sorted(df, ["text"], str(tmp_path / "export"))
    assert len(list_parquet_files(tmp_path / "export")) > 4
    assert read_rows_in_file_order(tmp_path / "export", "text") == [
        (text,) for text in texts
    ]
    assert_rows(numbered_df, enumerate(texts, 1))


@pytest.mark.usefixtures("many_partitions")
def test_monthly_export_is_sorted_and_overwrites_only_exported_months(spark, tmp_path):
    keys = list(product(map(day, range(1, 29)), (9, 10), ("10", "9")))
    february_key = (date(2023, 2, 1), 1, "7")

    def run_export(exported_keys):
        df = frame(
            spark, ENRICHED, [dict(zip(ENRICHED.key, key)) for key in exported_keys]
        )
        return export_months(df, str(tmp_path))

    run_export([february_key, *reversed(keys)])
    january_dir = tmp_path / ENRICHED.name / "month=2023-01-01"
    files = list_parquet_files(january_dir)
    assert (
        len(files) > 4 and read_rows_in_file_order(january_dir, *ENRICHED.key) == keys
    )

    reexported_df = run_export([february_key, february_key, (date(2023, 2, 2), 1, "7")])
    assert list_parquet_files(january_dir) == files
    assert_rows(
        reexported_df.filter(F.month("month") == 2).select("position"),
        [(1,), (1,), (3,)],
    )


def test_purge_archives_deleted_rows_once_when_retried(spark, warehouse, monkeypatch):
    current = (day(5), 1, "Main", "7", 10)
    obsolete = (day(5), 1, "Main", "8", 10)
    retained_rows = [
        current,
        (day(1), 1, "Main", "8", 10),
        (day(5), 1, "Main", None, 10),
    ]
    warehouse.table(USAGE).replace(frame(spark, USAGE, [*retained_rows, obsolete]))
    recomputed_df = frame(spark, DAILY_USAGE, [current, current])
    with monkeypatch.context() as patch:
        patch.setattr(ParquetTable, "replace", lambda *args, **kwargs: 0)
        purge_usage(warehouse, recomputed_df, since=day(2), label="purge")

    remaining_df = purge_usage(warehouse, recomputed_df, since=day(2), label="purge")
    assert_rows(DAILY_USAGE.conform(remaining_df), retained_rows)
    assert_rows(DAILY_USAGE.conform(warehouse.table(PURGED_USAGE).read()), [obsolete])


def test_rebuild_from_sql_binds_parameters_and_overwrites_result(
    warehouse, stations, tmp_path
):
    sql_path = tmp_path / "report.sql"
    tables = {"stations": str(tmp_path / "stations")}
    stations.write.parquet(tables["stations"])

    def rebuild(query: str, **parameters):
        sql_path.write_text(query)
        return rebuild_from_sql(warehouse, "report", sql_path, tables, parameters)

    status_query = "SELECT station_id FROM stations WHERE status = :status"
    assert_rows(rebuild(status_query, status="closed"), [(3,)])
    # Simulate a SQL injection attempt through a bound parameter.
    assert_rows(rebuild(status_query, status="x' OR '1' = '1"), [])
    assert_rows(
        rebuild("SELECT max(status) AS last, count(*) FROM stations"), [("closed", 3)]
    )
    assert not warehouse.spark.catalog.tableExists("stations")


def test_price_lines_are_either_valid_or_quarantined(spark, warehouse):
    texts = ["header", "7,Acme,5,5", "7,Acme,50", "7;Acme/5", ",Acme,5", "8,Acme,five"]
    lines_df = frame(
        spark, PRICE_LINES, [("a.txt", *line) for line in enumerate(texts, 1)]
    )
    bikes_df = build_validated_bikes(
        warehouse, lines_df, PriceBounds(Decimal(1), Decimal(10))
    )
    assert_rows(bikes_df, [("7", "Acme", Decimal("5.5"), "a.txt", 2, 2)])
    reasons = enumerate(
        ["out_of_range", "short_row", "no_bike_id", "bad_number"], start=3
    )
    expected = [
        ("a.txt", line_no, texts[line_no - 1], reason) for line_no, reason in reasons
    ]
    assert_rows(warehouse.rejected(QUARANTINED_LINES).read(), expected)


def test_validation_preserves_all_columns_in_clean_and_quarantined_rows(
    spark, warehouse, stations
):
    valid_trip = trip(1, end_station_id=None)
    invalid_trip = trip(2, None, end_station_id="1.0")
    screen_trips(warehouse, frame(spark, TRIPS, [valid_trip, invalid_trip]), stations)
    assert collect_dicts(warehouse.staging(CLEAN_TRIPS).read()) == [valid_trip]
    quarantined = collect_dicts(warehouse.rejected(QUARANTINED_TRIPS).read())
    assert quarantined == [{**invalid_trip, "rules": ["no_start_time", "bad_end_id"]}]


def test_strict_validation_raises_only_on_invalid_end_station_id(
    spark, warehouse, stations
):
    screen_trips(
        warehouse, frame(spark, TRIPS, [trip(1), trip(2, None)]), stations, strict=True
    )
    trips_df = frame(spark, TRIPS, [trip(3), trip(4, end_station_id="lost")])
    with pytest.raises(InvalidEndStation, match="Trip 4"):
        screen_trips(warehouse, trips_df, stations, strict=True)
    assert_rows(warehouse.staging(CLEAN_TRIPS).read().select("trip_id"), [(1,)])


def test_validation_reports_all_schema_mismatches(spark, warehouse, stations):
    trips_df = (
        frame(spark, TRIPS, [trip(1)]).drop("rider_type").withColumn("bike_id", lit(7))
    )
    with pytest.raises(
        SchemaMismatch, match="bike_id .* but is int; rider_type .* but is missing"
    ):
        screen_trips(warehouse, trips_df, stations)
