"""Update daily usage incrementally by recomputing only the dates affected by new trips."""

import logging
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.functions.dates import start_of_day
from spokehouse.plans.progress import (
    PROGRESS,
    read_offsets,
    save_positions,
    get_unread_rows,
)
from spokehouse.plans.trips import start_days, trips_starting_on
from spokehouse.plans.usage import DAILY_USAGE, sum_daily_usage
from spokehouse.schemas import STATIONS, TRIPS
from spokehouse.settings import CUT_OFF, FIRST_RUN, SECOND_RUN, UsageRules
from spokehouse.sinks.table import ParquetTable
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.snapshot import read_input

log = logging.getLogger(__name__)

USAGE_BY_DAY = DAILY_USAGE.named("usage_by_day").plus(updated_at="timestamp")


def usage_by_day(warehouse: Warehouse) -> ParquetTable:
    """Return the day-partitioned table maintained by ``update_usage``."""
    return replace(warehouse, period="day").table(USAGE_BY_DAY)


def update_usage(
    warehouse: Warehouse,
    trips: DataFrame,
    stations: DataFrame,
    now: datetime,
    landed_before: datetime | None = None,
    rules: UsageRules = UsageRules(),
) -> list[date]:
    """Recompute usage for the start dates of trips landed since the last run; return those dates.

    Without ``landed_before``, all visible trips are included, even from a partially landed batch.
    Offsets are committed last and each date is recomputed from all of its trips, so an interrupted
    run is safe to retry.
    """
    progress_table = warehouse.table(
        PROGRESS.named("usage_by_day_progress")
    ).recovered()
    if landed_before:
        trips = trips.filter(col("landed_at") < landed_before)
    start_offset = read_offsets(progress_table).get(TRIPS.name)
    new_trips, end_offset = get_unread_rows(trips, "landed_at", start_offset)
    if new_trips is None:
        return []

    if affected_days := start_days(new_trips):
        usage = sum_daily_usage(
            trips_starting_on(trips, affected_days), stations, rules
        )
        partitions = {day.isoformat() for day in affected_days}
        usage_by_day(warehouse).replace(
            usage.withColumn("updated_at", lit(now)), partitions
        )
    save_positions(progress_table, {TRIPS.name: end_offset})
    log.info("Recomputed the usage of %d days", len(affected_days))
    return affected_days


def incremental_usage(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Build usage from trips landed before the cutoff, then apply later trips incrementally."""
    warehouse = Warehouse.scratch(spark)
    trips, stations = (read_input(spark, data_dir, spec) for spec in (TRIPS, STATIONS))
    update_usage(
        warehouse, trips, stations, FIRST_RUN, landed_before=start_of_day(cut_off)
    )
    update_usage(warehouse, trips, stations, SECOND_RUN)
    return usage_by_day(warehouse).read()
