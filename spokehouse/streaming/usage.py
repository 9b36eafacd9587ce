"""Incremental daily and enriched usage from the trip stream, instead of hourly recomputation."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from spokehouse.operators.rows import add_totals, union_by_name
from spokehouse.plans.enrichment import ENRICHED, Dimensions, FixedDimensions, enrich
from spokehouse.plans.trips import VERSION_ORDER
from spokehouse.plans.usage import (
    DAILY_USAGE,
    USAGE_GROUP,
    filter_eligible_trips,
    sum_daily_usage,
)
from spokehouse.schemas import STATIONS, TRIPS
from spokehouse.session import checkpoint
from spokehouse.settings import UsageRules
from spokehouse.sinks.table import BatchStats, ParquetTable
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.snapshot import read_input
from spokehouse.streaming.job import StreamJob, parquet_source
from spokehouse.streaming.trips import replay_trips, split_unique_and_duplicate_trips

LIVE_USAGE = DAILY_USAGE.named("live_usage")
LIVE_ENRICHED = ENRICHED.named("live_enriched")

IDS_PER_PARTITION = 1 << 20
MAX_PARTITIONS = 1 << 16


def build_daily_usage_job(
    stations: DataFrame, rules: UsageRules = UsageRules()
) -> StreamJob:
    """Build a job that adds each batch's minutes to the group totals, without deduplication."""

    def process_batch(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
        usage = sum_daily_usage(batch, stations, rules)
        merge_totals = partial(add_totals, key=USAGE_GROUP, in_ranges=True)
        warehouse.table(LIVE_USAGE).fold_in(usage, merge_totals, label, arranged=True)

    source = parquet_source(TRIPS.minus("trip_id", "rider_type", "landed_at"))
    return StreamJob(LIVE_USAGE, source, process_batch)


def stream_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily round-trip usage as trips arrive, regardless of how late they are."""
    job = build_daily_usage_job(read_input(spark, data_dir, STATIONS))
    return job.catch_up(Warehouse.scratch(spark), replay_trips(spark, data_dir))


def compute_version_deltas(prior_versions: DataFrame, batch: DataFrame) -> DataFrame:
    """Return new latest versions with ``sign`` 1, and the versions they supersede with -1."""
    version = struct(*VERSION_ORDER)
    before, after = col("before"), col("after")
    changes = array(after.withField("sign", lit(1)), before.withField("sign", lit(-1)))
    return (
        union_by_name(batch, prior_versions.withColumn("is_earlier", lit(True)))
        .groupBy("trip_id")
        .agg(
            F.max(when(col("is_earlier"), version)).alias("before"),
            F.max(version).alias("after"),
        )
        .filter(~after.eqNullSafe(before))
        .select("trip_id", inline(changes))
        .filter(col("sign").isNotNull())
    )


@dataclass(frozen=True, eq=False)
class CorrectedUsage:
    """Daily usage based on each trip's latest version, stored in two tables named after a stream.

    A correction retracts the old version and adds the new one, so it can move minutes to another
    day, station or bike without rescanning a day's trips. Every version that was ever the latest
    is stored, partitioned by id range, and a batch reads only the partitions containing its ids.
    """

    name: str
    stations: DataFrame
    rules: UsageRules = UsageRules()
    ids_per_folder: int = IDS_PER_PARTITION

    def versions(self, warehouse: Warehouse) -> ParquetTable:
        partition_expr = f"pmod(trip_id div {self.ids_per_folder}, {MAX_PARTITIONS})"
        return warehouse.table(
            replace(TRIPS.named(f"{self.name}_versions"), filed_by=partition_expr)
        )

    def totals(self, warehouse: Warehouse) -> ParquetTable:
        """Return the totals table. Its counts identify empty or all-null groups after retractions."""
        spec = DAILY_USAGE.plus(n_trips="bigint", n_timed="bigint")
        return warehouse.table(spec.named(f"{self.name}_totals"))

    def read(self, warehouse: Warehouse, periods: Collection[str]) -> DataFrame:
        minutes_or_null = when(col("n_timed") > 0, col("minutes_in_use"))
        return (
            self.totals(warehouse)
            .read(periods)
            .withColumn("minutes_in_use", minutes_or_null)
        )

    @contextmanager
    def adding(
        self,
        warehouse: Warehouse,
        batch: DataFrame,
        label: str,
        batch_stats: BatchStats | None = None,
    ) -> Iterator[list[str]]:
        """Apply a batch to the totals and yield the changed partitions for the caller to publish.

        Versions are written only after the ``with`` block completes. Until then, a replay derives
        the same changes and partitions, and skips tables that already have them. Passing
        ``batch_stats`` collected for the versions table saves a batch scan.
        """

        def merge_totals(old: DataFrame, new: DataFrame) -> DataFrame:
            return add_totals(old, new, USAGE_GROUP, in_ranges=True).filter(
                col("n_trips") > 0
            )

        versions = self.versions(warehouse).recovered()
        batch_stats = batch_stats or versions.footprint_of(
            batch.select("trip_id"), "trip_id"
        )
        stored = versions.read(versions.periods_of(batch_stats))
        unique, duplicates, prior_versions = split_unique_and_duplicate_trips(
            stored, batch, batch_stats
        )
        partitioned_deltas = versions.distribute(
            compute_version_deltas(prior_versions, duplicates)
        )
        corrections = checkpoint(partitioned_deltas.drop(versions.folder_column))
        changes = unique.withColumn("sign", lit(1)).unionByName(corrections)
        sign, minutes = col("sign"), col("minutes")
        usage_deltas = (
            filter_eligible_trips(changes, self.stations, self.rules)
            .groupBy(*USAGE_GROUP)
            .agg(
                F.sum(sign * minutes).alias("minutes_in_use"),
                F.sum(sign).alias("n_trips"),
                F.sum(when(minutes.isNotNull(), sign)).alias("n_timed"),
            )
        )
        yield self.totals(warehouse).fold_in(
            usage_deltas, merge_totals, label, arranged=True
        )
        versions.append(
            changes.filter(sign > 0), label, versions.is_arranged(batch_stats)
        )


def build_enriched_usage_job(
    stations: DataFrame,
    dimensions: Dimensions,
    rules: UsageRules = UsageRules(),
    ids_per_folder: int = IDS_PER_PARTITION,
) -> StreamJob:
    """Build a job that maintains enriched usage from latest trip versions and static dimensions."""
    usage = CorrectedUsage(LIVE_ENRICHED.name, stations, rules, ids_per_folder)
    static_dimensions = FixedDimensions.of(dimensions)

    def process_batch(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
        with usage.adding(warehouse, batch, label) as periods:
            enriched = enrich(usage.read(warehouse, periods), static_dimensions)
            warehouse.table(LIVE_ENRICHED).replace(enriched, periods, label)

    return StreamJob(LIVE_ENRICHED, parquet_source(TRIPS), process_batch)


def stream_enriched_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the curated table from the trip stream, with corrections replacing prior versions."""
    stations = read_input(spark, data_dir, STATIONS)
    dimensions = Dimensions.of_snapshot(spark, data_dir)
    job = build_enriched_usage_job(stations, dimensions)
    return job.catch_up(Warehouse.scratch(spark), replay_trips(spark, data_dir))
