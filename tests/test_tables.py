"""Test that table writes are atomic, idempotent and limited to the target partitions."""

from dataclasses import replace
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, raise_error, when

from spokehouse.filesystem import Folder
from spokehouse.plans.loads import Load
from spokehouse.plans.maintenance import declare_model
from spokehouse.schemas import AUDIT_COLUMNS, MODEL_TABLES, USAGE, TableSpec
from spokehouse.sinks.catalog import declare_table, insert_with_defaults
from spokehouse.sinks.table import NULL_PARTITION, WriteInProgress
from spokehouse.sinks.warehouse import Warehouse
from tests.support import (
    assert_rows,
    list_parquet_files,
    frame,
    get_physical_plan,
    collect_dicts,
    utc,
)

EVENTS = TableSpec("events", {"date": "date", "value": "bigint"}, dated_by="date")
JANUARY = date(2023, 1, 15)
FEBRUARY = date(2023, 2, 15)
MARCH = date(2023, 3, 15)
ROWS = [(JANUARY, 1), (FEBRUARY, 2), (None, 3)]


@pytest.fixture
def table(spark, warehouse):
    events_table = warehouse.table(EVENTS)
    assert events_table.replace(frame(spark, EVENTS, ROWS)) == 3
    return events_table


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    df = warehouse.table(EVENTS).read()
    assert df.isEmpty() and dict(df.dtypes) == EVENTS.columns


def test_table_is_written_as_plain_parquet_with_declared_schema(spark, warehouse):
    table = warehouse.table(EVENTS)
    table.replace(
        frame(spark, "value string, extra int, date string", [("4", 0, "2023-01-15")])
    )
    assert_rows(spark.read.parquet(table.path), [(JANUARY, 4, date(2023, 1, 1))])


def test_partition_overwrite_can_clear_a_partition_and_preserves_others(spark, table):
    january_files = list_parquet_files(f"{table.path}/month=2023-01-01")
    table.replace(frame(spark, EVENTS, [(MARCH, 9)]), ["2023-02-01", "2023-03-01"])
    assert_rows(table.read(), [(JANUARY, 1), (MARCH, 9), (None, 3)])
    assert list_parquet_files(f"{table.path}/month=2023-01-01") == january_files


def test_rows_with_null_date_merge_into_null_partition(spark, table):
    table.fold_in(
        frame(spark, EVENTS, [(None, 4)]), lambda old_df, new_df: old_df.union(new_df)
    )
    assert_rows(table.read(), [*ROWS, (None, 4)])


def test_partition_overwrite_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="outside the periods"):
        table.replace(frame(spark, EVENTS, [(JANUARY, 9)]), ["2023-02-01"])
    assert_rows(table.read(), ROWS)


def test_read_rejects_mismatched_partition_granularity(spark, warehouse, table):
    daily_table = Warehouse(spark, warehouse.root, period="day").table(EVENTS)
    with pytest.raises(ValueError, match="not stored by day"):
        daily_table.read(["2023-01-15"])


def test_task_failure_during_write_leaves_table_unchanged(table):
    failing_expr = when(col("value") == 2, raise_error("disk full")).otherwise(0)
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().withColumn("value", failing_expr), label="run")
    assert_rows(table.read(), ROWS)
    assert not table.applied("run")


def test_labelled_write_is_idempotent(spark, table):
    for _ in range(2):
        table.append(frame(spark, EVENTS, [(JANUARY, 5)]), label="batch-1")
    assert_rows(table.read(), [*ROWS, (JANUARY, 5)])


@pytest.mark.parametrize(
    "periods", [None, ["2023-01-01", "2023-02-01"]], ids=["whole", "periods"]
)
@pytest.mark.parametrize("n_moves", range(7))
def test_write_is_atomic_when_interrupted_between_renames(
    spark, warehouse, table, monkeypatch, periods, n_moves
):
    original_move = Folder.move
    allowed_moves = iter(range(n_moves))
    new_rows = [(JANUARY, 10), (FEBRUARY, 20)]

    def fail_after_n_moves(folder, source, target):
        next(allowed_moves)
        original_move(folder, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move", fail_after_n_moves)
        try:
            table.replace(frame(spark, EVENTS, new_rows), periods, "run")
        except StopIteration:
            pass
    recovered_table = warehouse.table(EVENTS).recovered()
    committed_rows = [*new_rows, (None, 3)] if periods else new_rows
    assert_rows(
        recovered_table.read(),
        committed_rows if recovered_table.applied("run") else ROWS,
    )


def test_catalog_tables_default_audit_columns_and_share_data_with_warehouse(
    spark, warehouse
):
    warehouse = replace(warehouse, period="day")
    table = warehouse.table(USAGE)
    loaded_at = utc("2020-01-01")
    declare_model(warehouse, "model")
    start_time = datetime.now(timezone.utc)
    partial_df = frame(spark, "bike_id string, date date", [("7", JANUARY)])
    insert_with_defaults("model", table, partial_df)
    table.append(
        frame(spark, USAGE, [(MARCH, 1, "Main", "8", 5, loaded_at, loaded_at)])
    )
    declare_model(warehouse, "model")

    inserted, loaded = collect_dicts(spark.table("model.usage").orderBy("bike_id"))
    assert all(
        start_time <= inserted[name] <= datetime.now(timezone.utc)
        for name in AUDIT_COLUMNS
    )
    assert inserted["minutes_in_use"] is None and loaded["created_at"] == loaded_at
    assert table.read().count() == 2
    assert len(spark.catalog.listTables("model")) == 6


def test_merge_updates_row_inserted_with_sql(spark, warehouse):
    warehouse = replace(warehouse, period="day")
    declare_model(warehouse, "plain")
    for spec in MODEL_TABLES:
        assert dict(spark.table(f"plain.{spec.name}").dtypes) == spec.columns
    spark.sql(
        "INSERT INTO plain.usage (date, station_id, station_name, bike_id, minutes_in_use) "
        "VALUES (DATE '2023-01-15', 1, 'Main', '7', 5)"
    )
    row = (JANUARY, 1, "Main", "7", 9)
    merged_df = Load(USAGE, lambda _: frame(spark, USAGE, [row])).run(
        warehouse, utc("2030-01-01")
    )
    assert_rows(merged_df.drop(*AUDIT_COLUMNS), [row])


def test_declare_table_rejects_monthly_partitioning(warehouse):
    with pytest.raises(ValueError, match="stored by day"):
        declare_table("default", warehouse.table(USAGE))


def test_date_filter_prunes_daily_partitions(spark, warehouse):
    table = replace(warehouse, period="day").table(EVENTS)
    table.replace(frame(spark, EVENTS, ROWS))
    assert "PartitionFilters: [isnotnull(date" in get_physical_plan(
        table.read().filter("date > '2023'")
    )
    assert_rows(table.read(["2023-01-15", NULL_PARTITION]), [(JANUARY, 1), (None, 3)])


def test_interrupted_write_is_recovered_by_writer_not_reader(spark, table, monkeypatch):
    original_move = Folder.move

    def fail_on_new_file_move(folder, source, target):
        if "/new/" in source:
            raise OSError("power cut")
        original_move(folder, source, target)

    monkeypatch.setattr("spokehouse.sinks.table.READER_PATIENCE_SECONDS", 0)
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move", fail_on_new_file_move)
        with pytest.raises(OSError, match="power cut"):
            table.replace(frame(spark, EVENTS, [(MARCH, 9)]))
        patch.setattr(Folder, "move", None)
        with pytest.raises(WriteInProgress):
            table.read()
    table.append(frame(spark, EVENTS, [(MARCH, 10)]))
    assert_rows(table.read(), [(MARCH, 9), (MARCH, 10)])


def test_only_files_replaced_before_cutoff_are_eligible_for_expiry(
    spark, warehouse, table
):
    old_files = [file.name for file in list_parquet_files(table.path)]
    table.replace(frame(spark, EVENTS, [(MARCH, 9)]), label="run")
    assert not list(warehouse.replaced_folders(before=utc("2000-01-01")))
    (replaced_dir,) = warehouse.replaced_folders(before=utc("2999-01-01"))
    assert replaced_dir.endswith("/run/replaced")
    assert [file.name for file in list_parquet_files(replaced_dir)] == old_files
