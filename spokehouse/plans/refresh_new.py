"""Incremental hourly refresh: load newly landed input into the same tables as the full refresh."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.functions.dates import start_of_day
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import repartition_scan, union_by_name
from spokehouse.plans.enrichment import Dimensions, enrich
from spokehouse.plans.loads import (
    Load,
    bikes_load,
    rates_load,
    usage_load,
    weather_load,
    working_copy,
)
from spokehouse.plans.progress import (
    PROGRESS,
    ReadOffset,
    read_offsets,
    save_positions,
    get_unread_rows,
)
from spokehouse.plans.refresh import LoadReport, default_run_id, perform
from spokehouse.plans.run_log import RETRY_AT_ONCE, RetryPolicy, RunLog
from spokehouse.plans.trips import start_days, trips_starting_on
from spokehouse.schemas import (
    ARRIVAL_COLUMNS,
    BIKES,
    LOADED_TABLES,
    RATES,
    USAGE,
    USAGE_ENRICHED,
    WEATHER,
    TableSpec,
)
from spokehouse.session import run_concurrently
from spokehouse.settings import (
    CITY,
    CURRENCY,
    CUT_OFF,
    FEED_DAYS,
    FIRST_RUN,
    SECOND_RUN,
    DayRange,
    UsageRules,
)
from spokehouse.sinks.table import ParquetTable
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.snapshot import RawInputs

REFRESH_PROGRESS = PROGRESS.named("refresh_progress")


def refresh_new_input(
    warehouse: Warehouse,
    raw: RawInputs,
    now: datetime,
    *,
    days: DayRange = FEED_DAYS,
    rules: UsageRules = UsageRules(),
    currency: str = CURRENCY,
    city: str = CITY,
    run_id: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> dict[str, LoadReport]:
    """Load input landed since the last run, publish the changes, and report the loads that ran.

    Bikes, rates and weather are staged from new rows only. Usage is recomputed from all trips on
    days when a new trip starts. Only usage for a staged day or bike is re-enriched, and unchanged
    curated rows keep their audit timestamps. The first run enriches everything.

    End offsets are saved before loading and committed last, so an interrupted run can be resumed
    with its ``run_id`` or left to the next run without data loss.
    """
    run_log = RunLog(warehouse, run_id or f"new-{default_run_id(now)}", retry)
    offsets_table = warehouse.table(REFRESH_PROGRESS).recovered()
    start_offsets = read_offsets(offsets_table)

    def read_new_rows(spec: TableSpec) -> tuple[DataFrame | None, ReadOffset | None]:
        return get_unread_rows(
            getattr(raw, spec.name), ARRIVAL_COLUMNS[spec], start_offsets.get(spec.name)
        )

    new_inputs, offsets = zip(
        *run_concurrently(warehouse.spark, read_new_rows, ARRIVAL_COLUMNS)
    )
    lines, sheets, docs, trips = new_inputs
    candidate_loads = [
        bikes_load(lambda _: lines),
        rates_load(lambda _: sheets, days),
        weather_load(lambda _: repartition_scan(docs), days),
        usage_load(
            lambda _: trips_starting_on(raw.trips, start_days(trips)),
            lambda _: raw.stations,
            rules,
        ),
    ]
    loads = [load for load, df in zip(candidate_loads, new_inputs) if df is not None]
    if start_offsets and not loads:
        return {}

    end_offsets = {spec.name: offset for spec, offset in zip(ARRIVAL_COLUMNS, offsets)}
    pending_offsets_table = ParquetTable(warehouse.spark, run_log.folder.uri, PROGRESS)
    run_log.once(
        "fix_positions", lambda: save_positions(pending_offsets_table, end_offsets)
    )
    reports = perform(warehouse, run_log, loads, now)
    dimensions = Dimensions.of_warehouse(warehouse, currency, city)

    def enrich_affected(spark: SparkSession) -> DataFrame:
        if not start_offsets:
            return enrich(warehouse.table(USAGE).read(), dimensions)
        return enrich(_affected_usage(warehouse, loads, dimensions), dimensions)

    curated_load = Load(USAGE_ENRICHED, enrich_affected, only_changes=True)
    reports |= perform(warehouse, run_log, [curated_load], now)
    offsets_table.replace(pending_offsets_table.read(), label=run_log.run_id)
    return reports


def _affected_usage(
    warehouse: Warehouse, loads: list[Load], dimensions: Dimensions
) -> DataFrame:
    """Return the usage rows whose date or bike appears in the staged data."""
    staged = {spec: spec.empty(warehouse.spark) for spec in LOADED_TABLES}
    staged |= {load.target: load.staging(warehouse).read() for load in loads}
    new_dims = replace(dimensions, rates=staged[RATES], weather=staged[WEATHER])
    dates = union_by_name(
        new_dims.daily_rates, new_dims.daily_weather, staged[USAGE].select("date")
    )
    dates = broadcast_if_small(
        dates.select("date").distinct().withColumn("new_day", lit(True))
    )
    bikes = broadcast_if_small(
        staged[BIKES].select("bike_id", lit(True).alias("new_bike"))
    )
    usage_table = warehouse.table(USAGE)
    # A bike can appear in any partition, so prune partitions only when no bikes were staged.
    usage = usage_table.read(usage_table.periods_of(dates) if bikes.isEmpty() else None)
    flagged_usage = usage.join(dates, "date", "left").join(bikes, "bike_id", "left")
    return flagged_usage.filter(col("new_day") | col("new_bike"))


def incremental_refresh(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Refresh from the input landed before ``cut_off``, then load the rest incrementally."""
    warehouse = working_copy(spark, data_dir, LOADED_TABLES)
    raw = RawInputs.of_snapshot(spark, data_dir)
    initial_inputs = {
        spec.name: getattr(raw, spec.name).filter(
            col(arrival_col) < start_of_day(cut_off)
        )
        for spec, arrival_col in ARRIVAL_COLUMNS.items()
    }
    refresh_new_input(
        warehouse, replace(raw, **initial_inputs), FIRST_RUN, retry=RETRY_AT_ONCE
    )
    refresh_new_input(warehouse, raw, SECOND_RUN, retry=RETRY_AT_ONCE)
    return warehouse.table(USAGE_ENRICHED).read()
