"""Hourly refresh: run four loads concurrently, then enrich the merged tables."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from spokehouse.operators.rows import union_by_name
from spokehouse.plans.enrichment import Dimensions, enrichment_load
from spokehouse.plans.loads import (
    Load,
    bikes_load,
    rates_load,
    lazy_extract,
    usage_load,
    weather_load,
    working_copy,
)
from spokehouse.plans.run_log import (
    RETRY_AT_ONCE,
    RetryPolicy,
    RunLog,
    TaskFailed,
    announce,
)
from spokehouse.schemas import LOADED_TABLES, STATIONS, TRIPS, USAGE, USAGE_ENRICHED
from spokehouse.session import run_concurrently
from spokehouse.settings import (
    CITY,
    CURRENCY,
    FEED_DAYS,
    FIRST_RUN,
    SECOND_RUN,
    DayRange,
    UsageRules,
)
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.files import read_lines
from spokehouse.sources.price_lists import restore_price_lists
from spokehouse.sources.rate_sheets import read_rate_sheets, restore_rate_sheets
from spokehouse.sources.snapshot import input_path
from spokehouse.sources.weather import read_weather_docs, restore_weather_docs

REFRESHED_TABLES = (*LOADED_TABLES, USAGE_ENRICHED)


@dataclass(frozen=True)
class Locations:
    """Input paths: three landing directories of text files and two Parquet tables."""

    price_lists: str
    rate_sheets: str
    weather_docs: str
    trips: str
    stations: str


class LoadReport(NamedTuple):
    n_staged: int
    n_rejected: int


def refresh(
    warehouse: Warehouse,
    locations: Locations,
    now: datetime,
    *,
    days: DayRange = FEED_DAYS,
    rules: UsageRules = UsageRules(),
    currency: str = CURRENCY,
    city: str = CITY,
    run_id: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
    on_attempt: Callable[[str], None] = announce,
) -> dict[str, LoadReport]:
    """Refresh all tables with ``now`` as the audit timestamp and return row counts per table.

    The curated table is built only if all four loads succeed. To resume an interrupted run, call
    again with its ``run_id``, which is derived from ``now`` by default. Completed tasks are
    skipped, and each merge is applied once per run even if its completion was never recorded.
    """
    run_log = RunLog(warehouse, run_id or default_run_id(now), retry, on_attempt)
    loads = [
        bikes_load(lazy_extract(read_lines, locations.price_lists)),
        rates_load(lazy_extract(read_rate_sheets, locations.rate_sheets), days),
        weather_load(
            lazy_extract(read_weather_docs, locations.weather_docs, days), days
        ),
        usage_load(
            lazy_extract(TRIPS.read, locations.trips),
            lazy_extract(STATIONS.read, locations.stations),
            rules,
        ),
    ]
    reports = perform(warehouse, run_log, loads, now)
    dimensions = Dimensions.of_warehouse(warehouse, currency, city)
    enrichment = enrichment_load(warehouse.table(USAGE).read(), dimensions)
    return reports | perform(warehouse, run_log, [enrichment], now)


def perform(
    warehouse: Warehouse, run_log: RunLog, loads: Iterable[Load], now: datetime
) -> dict[str, LoadReport]:
    """Stage and merge independent loads concurrently, recording each task in the run log."""

    def stage_and_merge(load: Load) -> tuple[str, LoadReport]:
        name = load.target.name
        n_staged = run_log.once(f"stage_{name}", lambda: load.stage(warehouse))
        n_rejected = run_log.once(
            f"merge_{name}", lambda: load.merge(warehouse, now, run_log.run_id)
        )
        return name, LoadReport(n_staged, n_rejected)

    return dict(run_concurrently(warehouse.spark, stage_and_merge, loads))


def default_run_id(now: datetime) -> str:
    return f"refresh-{now.astimezone(timezone.utc):%Y%m%dT%H%M%S}"


def restore_snapshot(spark: SparkSession, data_dir: str) -> tuple[Warehouse, Locations]:
    """Restore a snapshot's tables to a warehouse and its inputs to files, ready for a refresh."""
    restore_fns = [restore_price_lists, restore_rate_sheets, restore_weather_docs]
    folders = run_concurrently(
        spark, lambda restore: restore(spark, data_dir), restore_fns
    )
    locations = Locations(
        *folders, input_path(data_dir, TRIPS), input_path(data_dir, STATIONS)
    )
    return working_copy(spark, data_dir, LOADED_TABLES), locations


def count_table_rows(
    warehouse: Warehouse, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count each refreshed table's rows, in total (``n_rows``) and per named condition."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return union_by_name(
        *(
            warehouse.table(spec)
            .read()
            .agg(
                lit(spec.name).alias("table_name"), count("*").alias("n_rows"), *counts
            )
            for spec in REFRESHED_TABLES
        )
    )


def count_run_changes(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Count the rows per table that the run at ``run_time`` inserted, updated or left untouched."""
    is_inserted = col("created_at") == run_time
    is_touched = col("updated_at") == run_time
    conditions = {
        "n_inserted": is_inserted,
        "n_updated": is_touched & ~is_inserted,
        "n_untouched": ~is_touched & ~is_inserted,
    }
    return count_table_rows(warehouse, conditions)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four loads from the raw inputs, then enrich and publish the curated table."""
    warehouse, locations = restore_snapshot(spark, data_dir)
    refresh(warehouse, locations, FIRST_RUN, retry=RETRY_AT_ONCE)
    return warehouse.table(USAGE_ENRICHED).read()


def hourly_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice from the same inputs and count the second run's changes to each table."""
    warehouse, locations = restore_snapshot(spark, data_dir)
    for now in (FIRST_RUN, SECOND_RUN):
        refresh(warehouse, locations, now, retry=RETRY_AT_ONCE)
    return count_run_changes(warehouse, SECOND_RUN)


def resume_refresh(
    spark: SparkSession, data_dir: str, stop_at: str = "merge_usage"
) -> DataFrame:
    """Simulate a task failure, resume the run, and count rows written before and after restart."""
    warehouse, locations = restore_snapshot(spark, data_dir)
    injected_error = OSError(f"Rehearsed outage in {stop_at}")
    restart_time = FIRST_RUN + timedelta(minutes=5)

    def inject_failure(task: str) -> None:
        if task == stop_at:
            raise injected_error

    try:
        refresh(
            warehouse,
            locations,
            FIRST_RUN,
            retry=RETRY_AT_ONCE,
            on_attempt=inject_failure,
        )
    except TaskFailed as exc:
        if exc.__cause__ is not injected_error:
            raise
    refresh(
        warehouse,
        locations,
        restart_time,
        run_id=default_run_id(FIRST_RUN),
        retry=RETRY_AT_ONCE,
    )
    updated_at = col("updated_at")
    conditions = {
        "n_before_stop": updated_at == FIRST_RUN,
        "n_after_restart": updated_at == restart_time,
    }
    return count_table_rows(warehouse, conditions)
