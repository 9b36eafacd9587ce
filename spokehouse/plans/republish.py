"""Incrementally update enriched usage by recomputing only the partitions whose inputs changed.

A merge updates the audit timestamp of every matched row, changed or not, so timestamps cannot
detect changes to bikes, rates or weather. Instead, each run saves the values it used for the next
run to compare against.
"""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import all_not_null, differing_rows
from spokehouse.plans.enrichment import ENRICHED, Dimensions, enrich
from spokehouse.plans.loads import load_rates, working_copy
from spokehouse.schemas import AUDIT_COLUMNS, BIKES, NUMERIC, RATE, USAGE, TableSpec
from spokehouse.session import checkpoint
from spokehouse.settings import FIRST_RUN, SECOND_RUN
from spokehouse.sinks.table import NULL_PARTITION, ParquetTable
from spokehouse.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

CURRENT_ENRICHED = ENRICHED.named("enriched_current").plus(updated_at="timestamp")
APPLIED_BIKES = BIKES.named("enriched_current_bikes").minus(*AUDIT_COLUMNS)
APPLIED_DAYS = TableSpec(
    "enriched_current_days", {"date": "date", "rate": RATE, "temperature": NUMERIC}
)
APPLIED_PARTITIONS = TableSpec(
    "enriched_current_folders", {"folder": "string", "written_at": "bigint"}
)


def periods_with_bikes(
    usage: ParquetTable, bikes: DataFrame, besides: Collection[str] = ()
) -> list[str]:
    """Return the usage partitions containing any of ``bikes``; skip the scan if it is empty.

    Partitions in ``besides`` are neither scanned nor returned.
    """
    candidate_partitions = set(usage.periods()).difference(besides)
    if not candidate_partitions:
        return []
    bike_ids = broadcast_if_small(
        bikes.select("bike_id").filter(all_not_null("bike_id"))
    )
    if bike_ids.isEmpty():
        return []
    return usage.periods_of(
        usage.read(candidate_partitions).join(bike_ids, "bike_id", "left_semi")
    )


def update_enriched(
    warehouse: Warehouse, usage: ParquetTable, dimensions: Dimensions, now: datetime
) -> list[str]:
    """Overwrite the partitions whose usage, rates, weather or bikes changed; return their names.

    The output is partitioned like ``usage``. Usage changes are detected from partition write
    times, so partitions other than those being overwritten are scanned only when a bike changes.
    The applied inputs are saved last, so the next run redoes the work of an interrupted one.
    """
    enriched_table = replace(warehouse, period=usage.period).table(CURRENT_ENRICHED)
    applied_days, applied_bikes, applied_partitions = (
        warehouse.table(spec).recovered()
        for spec in (APPLIED_DAYS, APPLIED_BIKES, APPLIED_PARTITIONS)
    )
    write_times = usage.written_at()
    applied_write_times = dict(applied_partitions.read().collect())
    days = APPLIED_DAYS.conform(dimensions.days)
    bikes = APPLIED_BIKES.conform(dimensions.bikes)
    changed_bikes = checkpoint(differing_rows(bikes, applied_bikes.read()))
    stale = {
        partition for partition, _ in write_times.items() ^ applied_write_times.items()
    }
    stale |= write_times.keys() & set(
        usage.periods_of(differing_rows(days, applied_days.read()))
    )
    if write_times.keys() - stale:
        stale |= set(periods_with_bikes(usage, changed_bikes))
    # Usage with a null date has no rate and is never enriched.
    partitions = sorted(stale - {NULL_PARTITION})

    if partitions:
        enriched = enrich(usage.read(partitions), dimensions)
        enriched_table.replace(enriched.withColumn("updated_at", lit(now)), partitions)
        applied_days.replace(days)
        applied_partitions.replace(
            APPLIED_PARTITIONS.frame(warehouse.spark, write_times.items())
        )
    if not changed_bikes.isEmpty():
        applied_bikes.replace(bikes)
    log.info("Enriched %d periods again", len(partitions))
    return partitions


def incremental_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all usage, load new rates, then recompute only the months whose euro rates changed."""
    warehouse = working_copy(spark, data_dir, [USAGE])
    usage = warehouse.table(USAGE)
    dimensions = Dimensions.of_snapshot(spark, data_dir)
    update_enriched(warehouse, usage, dimensions, FIRST_RUN)
    updated_dimensions = replace(dimensions, rates=load_rates(spark, data_dir))
    update_enriched(warehouse, usage, updated_dimensions, SECOND_RUN)
    return warehouse.table(CURRENT_ENRICHED).read()
