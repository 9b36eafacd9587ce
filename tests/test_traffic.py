"""Tests that merges and streaming jobs avoid unnecessary scans and shuffles."""

import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    sha2,
    spark_partition_id,
    struct,
    timestamp_add,
    timestamp_seconds,
)

from spokehouse.operators.days import partition_by_days, rows_per_day
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import (
    repartition_scan,
    union_by_name,
    exclude_matching_rows,
)
from spokehouse.operators.sessions import merge_sessions
from spokehouse.operators.upsert import merge_rows
from spokehouse.plans.enrichment import Dimensions, enrich
from spokehouse.plans.loads import Load, usage_load
from spokehouse.plans.republish import periods_with_bikes
from spokehouse.schemas import (
    ARRIVAL_COLUMNS,
    BIKES,
    PRICE_LINES,
    RATES,
    TRIPS,
    WEATHER,
)
from spokehouse.session import checkpoint
from spokehouse.settings import CITY, FIRST_RUN, SECOND_RUN
from spokehouse.streaming.curated import curated_job, rejected_rows
from spokehouse.streaming.job import land_rows
from spokehouse.streaming.trips import (
    TRIP_LOG_JOB,
    build_bike_sessions_job,
    split_unique_and_duplicate_trips,
)
from spokehouse.streaming.usage import build_enriched_usage_job
from tests.support import (
    assert_rows,
    list_parquet_files,
    frame,
    get_physical_plan,
    trip,
    collect_tuples,
)

N_TRIPS = 20_000


@pytest.fixture
def shuffled(spark):
    """Measure shuffle writes (``rows``, ``bytes``) and input rows (``read``) in a with block."""
    sc = spark.sparkContext

    @contextmanager
    def capture_metrics():
        job_group = uuid.uuid4().hex
        metrics = Counter()
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            yield metrics
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
            # Long sessions evict skipped stages from the status store first; those ran no tasks.
            if tracker.getStageInfo(stage_id) is None:
                continue
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            metrics.update(read=stage.inputRecords())

    return capture_metrics


@pytest.fixture(scope="module")
def trips(spark):
    """Return synthetic trips, one per bike, each with an incompressible 128-character string."""
    id_str = col("id").cast("string")
    overrides = {
        "trip_id": col("id"),
        "bike_id": id_str,
        "rider_type": sha2(id_str, 512),
    }
    columns = {column: lit(value) for column, value in trip(0).items()} | overrides
    return checkpoint(TRIPS.conform(spark.range(0, N_TRIPS, 1, 2).withColumns(columns)))


def test_land_rows_splits_tied_timestamps_without_shuffling_rows(
    spark, trips, shuffled, tmp_path
):
    with shuffled() as metrics:
        land_rows(trips, str(tmp_path), "landed_at", 3)
    assert metrics["rows"] < 100
    assert_rows(TRIPS.read(spark, str(tmp_path)), collect_tuples(trips))
    rows_per_batch = Counter()
    for file in list_parquet_files(tmp_path):
        rows_per_batch[file.name.split("-")[2]] += pq.read_metadata(file).num_rows
    assert len(rows_per_batch) == 3 and min(rows_per_batch.values()) > N_TRIPS / 4


@pytest.mark.parametrize("is_hot", [False, True])
def test_merge_result_is_the_same_with_and_without_skew_handling(
    spark, monkeypatch, is_hot
):
    monkeypatch.setattr("spokehouse.operators.upsert.has_hot_key", lambda *_: is_hot)
    schema = "id string, value int, version int"
    target_df = frame(
        spark, schema, [("a", 1, 1), ("a", 2, 9), ("b", 3, 1), (None, 4, 1)]
    )
    source_df = frame(
        spark, schema, [("a", None, 5), ("c", 6, 5), (None, 7, 5), (None, 7, 5)]
    )
    assert_rows(
        merge_rows(target_df, source_df, ["id"], version=["version"]).drop("version"),
        [("a", None), ("a", 2), ("b", 3), ("c", 6), (None, 4), (None, 7), (None, 7)],
    )


@pytest.mark.parametrize(
    ("max_bytes", "expected"),
    [(1000, [[4], [1, 3, 3], [1]]), (0, [[], [1, 3, 3, 4], [1, 2, 2]])],
    ids=["few repeats", "many repeats"],
)
def test_split_isolates_duplicate_ids_when_broadcastable(
    spark, monkeypatch, max_bytes, expected
):
    monkeypatch.setattr("spokehouse.operators.joins.BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr("spokehouse.streaming.trips.MAX_BROADCAST_IDS", 0)
    stored_df, batch_df = (
        frame(spark, TRIPS, map(trip, ids)) for ids in ([1, 2, 2], [1, 3, 3, 4])
    )
    splits = split_unique_and_duplicate_trips(stored_df, batch_df)
    assert [sorted(row[0] for row in collect_tuples(df)) for df in splits] == expected


@pytest.mark.parametrize(
    ("max_bytes", "n_enriched"), [(1000, 1), (0, 4)], ids=["few", "many"]
)
def test_late_price_reenriches_only_affected_bikes_when_broadcastable(
    spark, warehouse, stations, monkeypatch, max_bytes, n_enriched
):
    job = curated_job(stations)
    day = date(2023, 1, 5)
    enriched_counts = []
    dimension_rows = {
        BIKES: [(bike_id, "Acme", 100) for bike_id in "789"],
        RATES: [(day, "EUR", 25)],
        WEATHER: [(day, CITY, 3)],
    }
    for spec, rows in dimension_rows.items():
        warehouse.table(spec).replace(frame(spark, spec, rows))

    def process_batch(label: str, trip_rows: list, price_lines: list) -> None:
        input_dfs = (
            frame(spark, spec, rows).select(
                lit(spec.name).alias("input"), struct("*").alias(spec.name)
            )
            for spec, rows in ((TRIPS, trip_rows), (PRICE_LINES, price_lines))
        )
        job.fold(warehouse, union_by_name(*input_dfs), label)

    def enrich_spy(usage, dimensions):
        enriched_counts.append(usage.count())
        return enrich(usage, dimensions)

    renamed_station_trips = [
        trip(3, bike_id="9"),
        trip(4, bike_id="9", start_station_name="Renamed"),
    ]
    process_batch("a", [trip(1), trip(2, bike_id="8"), *renamed_station_trips], [])
    monkeypatch.setattr("spokehouse.streaming.curated.enrich", enrich_spy)
    monkeypatch.setattr("spokehouse.operators.joins.BROADCAST_BYTES", max_bytes)
    process_batch("b", [], [("a.txt", 2, "7,Acme,200")])
    assert enriched_counts == [n_enriched]
    curated_df = warehouse.table(job.table).read()
    assert_rows(
        curated_df.select("bike_id", "bike_price_czk"), [("7", 5000), ("8", 2500)]
    )
    assert_rows(rejected_rows(warehouse).read().select("bike_id"), [("9",)] * 2)


def test_load_rerun_shuffles_each_row_once(
    warehouse, trips, stations, shuffled, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    load = usage_load(lambda _: trips, lambda _: stations)
    load.run(warehouse, FIRST_RUN)
    with shuffled() as metrics:
        load.merge(warehouse, SECOND_RUN)
    # One shuffle each for the staged keys, the staged rows and the target rows.
    assert metrics["rows"] < 3.1 * N_TRIPS
    audit_df = (
        warehouse.table(load.target).read().groupBy("created_at", "updated_at").count()
    )
    assert_rows(audit_df, [(FIRST_RUN, SECOND_RUN, N_TRIPS)])


def test_scan_with_one_partition_per_core_is_not_repartitioned(spark):
    n_cores = spark.sparkContext.defaultParallelism
    scan_df = checkpoint(spark.range(0, n_cores, 1, n_cores))
    assert "Exchange" not in get_physical_plan(repartition_scan(scan_df))


def test_enriched_usage_does_not_shuffle_full_rows_of_unique_trips(
    spark, warehouse, trips, stations, shuffled
):
    day = date(2023, 1, 5)
    dimensions = Dimensions(
        frame(spark, BIKES, [("7", "Acme", 100)]),
        frame(spark, RATES, [(day, "EUR", 25)]),
        frame(spark, WEATHER, [(day, CITY, 3)]),
    )
    job = build_enriched_usage_job(stations, dimensions)
    with shuffled() as metrics:
        job.fold(
            warehouse,
            trips.union(frame(spark, TRIPS, [trip(7, duration_minutes=15)])),
            "a",
        )
    # One shuffle each for the trip IDs, the trip minutes and the usage totals.
    assert metrics["rows"] < 3.1 * N_TRIPS and metrics["bytes"] < 100 * N_TRIPS
    assert_rows(warehouse.table(job.table).read().select("minutes_in_use"), [(15,)])


def test_trip_log_does_not_shuffle_full_rows_of_unique_trips(
    warehouse, trips, shuffled
):
    with shuffled() as metrics:
        TRIP_LOG_JOB.fold(warehouse, trips.union(trips.filter("trip_id < 100")), "a")
    assert metrics["bytes"] < 50 * N_TRIPS
    assert_rows(
        warehouse.table(TRIP_LOG_JOB.table).read(),
        collect_tuples(trips.drop("landed_at")),
    )


def test_trip_log_writes_one_file_per_partition_for_unsorted_batch(warehouse, trips):
    start = timestamp_add("month", (col("trip_id") % 20).cast("int"), "start_time")
    TRIP_LOG_JOB.fold(
        warehouse, trips.withColumn("start_time", start).repartition(10), "a"
    )
    assert len(list_parquet_files(warehouse.table(TRIP_LOG_JOB.table).path)) == 20


@pytest.mark.parametrize("max_bytes", [1 << 26, 0], ids=["few bikes", "many bikes"])
def test_trips_are_merged_into_sessions_in_one_shuffle(
    warehouse, trips, shuffled, monkeypatch, max_bytes
):
    monkeypatch.setattr("spokehouse.operators.joins.BROADCAST_BYTES", max_bytes)
    job = build_bike_sessions_job()
    trip_id = col("trip_id").cast("int")
    start = timestamp_add("minute", trip_id, "start_time")
    batch_df = trips.withColumns(
        {"bike_id": (trip_id % 100).cast("string"), "start_time": start}
    )
    job.fold(warehouse, batch_df.filter(trip_id < 100), "a")
    with shuffled() as metrics:
        job.fold(warehouse, batch_df, "b")
    # One shuffle by bike to sessionize, and one to partition by period.
    assert metrics["rows"] < 2.1 * N_TRIPS
    session_sizes_df = warehouse.table(job.table).read().groupBy("n_trips").count()
    assert_rows(session_sizes_df, [(1, N_TRIPS - 100), (2, 100)])


@pytest.mark.parametrize("key", ["7", None])
def test_hot_key_intervals_are_preaggregated_before_shuffle(spark, shuffled, key):
    ts = timestamp_seconds("id")
    columns = {"key": lit(key).cast("string"), "session_start": ts, "session_end": ts}
    intervals_df = spark.range(100_000).withColumns({**columns, "n": lit(1)})
    with shuffled() as metrics:
        assert_rows(
            merge_sessions(intervals_df, "key", ["n"], 30).select("n"), [(100_000,)]
        )
    assert metrics["rows"] < 1000


def test_changes_only_load_skips_checkpoint_for_new_partitions(
    warehouse, trips, stations, monkeypatch
):
    load = replace(usage_load(lambda _: trips, lambda _: stations), only_changes=True)
    monkeypatch.setattr("spokehouse.plans.loads.checkpoint_and_measure", None)
    assert load.run(warehouse, FIRST_RUN).count() == N_TRIPS


def test_exclude_matching_rows_preserves_unmatched_duplicates(spark):
    schema = "id string, value int"
    df = frame(spark, schema, [("a", 1), ("a", 2), ("a", 2), (None, None), ("b", None)])
    existing_df = frame(spark, schema, [("a", 1), ("a", 1), (None, None), ("b", 3)])
    assert_rows(
        exclude_matching_rows(df, existing_df), [("a", 2), ("a", 2), ("b", None)]
    )


@pytest.fixture
def dimensions(spark, warehouse):
    """Seed and return price, rate and weather dimensions for the default ``trip`` bike and date."""
    day = date(2023, 1, 5)
    dimension_rows = {
        BIKES: ("7", "Acme", 100),
        RATES: (day, "EUR", 25),
        WEATHER: (day, CITY, 3),
    }
    for spec, row in dimension_rows.items():
        warehouse.table(spec).replace(frame(spark, spec, [row]))
    return Dimensions.of_warehouse(warehouse)


def test_enriched_usage_computes_batch_stats_in_one_scan(
    warehouse, trips, stations, dimensions, shuffled
):
    job = build_enriched_usage_job(stations, dimensions)
    with shuffled() as metrics:
        job.fold(warehouse, trips, "a")
    # Five scans of the trips, two of the trip minutes and one of the usage totals.
    assert N_TRIPS < metrics["read"] < 8.1 * N_TRIPS


def test_daily_lookup_is_reused_across_edge_case_batches(
    spark, warehouse, stations, dimensions, monkeypatch
):
    lookup_dfs = []

    def broadcast_spy(df):
        lookup_dfs.append(df)
        return broadcast_if_small(df)

    monkeypatch.setattr("spokehouse.plans.enrichment.broadcast_if_small", broadcast_spy)
    job = build_enriched_usage_job(stations, dimensions)
    batches = {
        "copies": [trip(1), trip(1), trip(-2), trip(3, None), trip(4, bike_id=None)],
        "empty": [],
        "without_ids": [trip(None), trip(None, duration_minutes=100)],
        "corrected": [trip(1, duration_minutes=15), trip(-2), trip(3)],
    }
    for label, rows in batches.items():
        job.fold(warehouse, frame(spark, TRIPS, rows), label)
    assert_rows(warehouse.table(job.table).read().select("minutes_in_use"), [(135,)])
    assert len(lookup_dfs) == 1


def test_merge_by_date_computes_ranges_without_extra_scan(warehouse, trips, shuffled):
    readings = trips.selectExpr(
        "DATE '2023-01-05' + int(trip_id % 90) AS date", "bike_id AS city"
    )
    load = Load(
        WEATHER, lambda _: readings.withColumn("temperature", lit(3)), unique_keys=True
    )
    load.run(warehouse, FIRST_RUN)
    with shuffled() as metrics:
        load.merge(warehouse, SECOND_RUN)
    # One scan each for the target dates, the target rows and the staged rows.
    assert N_TRIPS < metrics["read"] < 3.1 * N_TRIPS and metrics["rows"] < 2.1 * N_TRIPS
    assert len(list_parquet_files(warehouse.table(WEATHER).path)) < 8


def test_merge_by_date_preserves_null_and_duplicate_keys(spark, warehouse, monkeypatch):
    monkeypatch.setattr("spokehouse.operators.days.MIN_ROWS_PER_TASK", 1)
    day, epoch = date(2023, 1, 5), date(1970, 1, 1)
    null_key_rows = [(None, "a", 3), (day, None, 4)]
    target_rows = [(day, "a", 1), (day, "a", 2), (epoch, "a", 5), *null_key_rows]
    staged_rows = [
        (day, "a", None),
        (epoch, "a", 6),
        (date(1969, 12, 31), "a", 7),
        *null_key_rows,
    ]
    warehouse.table(WEATHER).replace(frame(spark, WEATHER, target_rows))
    for rows in ([*staged_rows, (day, "b", 8), (day, "b", 8)], []):
        load = Load(WEATHER, partial(frame, spec=WEATHER, rows=rows))
        merged_df = load.run(warehouse, FIRST_RUN).select("date", "city", "temperature")
        assert_rows(merged_df, [*staged_rows, *null_key_rows, (day, "a", None)])


@pytest.mark.parametrize("hot_day", ["DATE '2023-01-05'", "NULL"])
def test_partition_by_days_balances_skew_and_colocates_keys_despite_wrong_counts(
    spark, hot_day
):
    date_expr = f"IF(id % 2 = 0, {hot_day}, DATE '2023-01-01' + int(id % 50)) AS date"
    df = spark.range(100_000).selectExpr(date_expr, "id % 50000 AS id")
    key = ["date", "id"]
    day_counts = dict(df.agg(rows_per_day("date")).first()[0])
    task_sizes_df = (
        partition_by_days(df, key, day_counts).groupBy(spark_partition_id()).count()
    )
    assert task_sizes_df.agg(F.max("count")).first()[0] < 1.1 * 100_000 / 8
    key_counts_df = (
        partition_by_days(df, key, {-1: 100_000}).groupBy(*key, "_task").count()
    )
    assert key_counts_df.filter("count = 2").count() == 50_000


def test_merge_by_date_detects_hot_key_in_target(spark):
    target_df = spark.range(100_000).selectExpr(
        "DATE '1970-01-02' AS date", "id AS value"
    )
    source_df = frame(spark, "date date, value bigint", [(date(1970, 1, 2), -1)])
    merged_df = merge_rows(target_df, source_df, ["date"], source_days={1: 1})
    assert "Window" not in get_physical_plan(merged_df)
    assert_rows(merged_df.groupBy("value").count(), [(-1, 100_000)])


def make_curated_batch(spark, **inputs):
    """Build a micro-batch for the curated stream from each input's DataFrame or list of rows."""

    def tag_input(spec):
        rows = inputs.get(spec.name, [])
        rows = frame(spark, spec, rows) if isinstance(rows, list) else rows
        return rows.select(lit(spec.name).alias("input"), struct("*").alias(spec.name))

    return union_by_name(*map(tag_input, ARRIVAL_COLUMNS))


def test_dimension_inputs_do_not_trigger_extra_trip_scans(spark, warehouse, stations):
    day = date(2023, 1, 5)
    n_scans = spark.sparkContext.accumulator(0)
    weather_csv = f'name,datetime,temp,conditions,description\n"{CITY}",{day},3,,'
    # Synthetic data with duplicates, missing keys and missing payloads.
    batch_df = make_curated_batch(
        spark,
        trips=[
            trip(1),
            trip(2),
            trip(2),
            trip(None),
            trip(3, None),
            trip(4, bike_id=None),
        ],
        price_lines=[("a.txt", 2, "7,Acme,100")] * 2
        + [("a.txt", 3, None), ("a.txt", 4, ",X,1")],
        rate_sheets=[
            (1, day, None, "banner\nhead\nEMU|euro|1|EUR|25"),
            (2, day, None, None),
        ],
        weather_docs=[
            (1, "Austin", day, day, None, weather_csv),
            (2, "Austin", day, day, None, ""),
        ],
    )

    def count_trip_scans(record_batches):
        for batch in record_batches:
            n_scans.add(
                sum(row["trip_id"] == 1 for row in batch["trips"].to_pylist() if row)
            )
            yield batch

    job = curated_job(stations)
    # mapInArrow blocks predicate pushdown to the inputs, as a streaming micro-batch does.
    job.fold(
        warehouse,
        batch_df.coalesce(1).mapInArrow(count_trip_scans, batch_df.schema),
        "a",
    )
    job.fold(warehouse, make_curated_batch(spark), "empty")
    curated_df = warehouse.table(job.table).read()
    assert_rows(
        curated_df.select("minutes_in_use", "temperature", "bike_price_czk"),
        [(30, 3, 2500)],
    )
    assert n_scans.value == 5


def test_periods_with_bikes_does_not_scan_excluded_partitions(spark, warehouse, opened):
    table = warehouse.table(TRIPS)
    months = ["2023-01-01", "2023-02-01", "2023-03-01"]
    trip_rows = [trip(1), trip(2, months[1]), trip(3, months[2], bike_id="8")]
    table.replace(frame(spark, TRIPS, trip_rows))
    bikes_df = frame(spark, BIKES, [("7",), ("7",), (None,)])
    assert periods_with_bikes(table, bikes_df, besides=months) == [] and not opened
    assert periods_with_bikes(table, bikes_df, besides=months[:1]) == [months[1]]
    assert not any(months[0] in file for file in opened[TRIPS.name])
