"""Table loads that stage source data and upsert it into a target table."""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from spokehouse.filesystem import Folder
from spokehouse.operators.days import rows_per_day
from spokehouse.operators.dedup import split_duplicate_keys
from spokehouse.operators.rows import exclude_matching_rows
from spokehouse.operators.upsert import upsert
from spokehouse.plans.usage import USAGE_GROUP, filter_eligible_trips
from spokehouse.schemas import BIKES, RATES, STATIONS, TRIPS, USAGE, WEATHER, TableSpec
from spokehouse.session import checkpoint_and_measure, run_concurrently
from spokehouse.settings import FEED_DAYS, FIRST_RUN, DayRange, UsageRules
from spokehouse.sinks.table import ParquetTable
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.files import read_lines
from spokehouse.sources.objects import read_signed_lines, restore_signed_objects
from spokehouse.sources.price_lists import latest_prices, restore_price_lists
from spokehouse.sources.rate_sheets import (
    latest_rates,
    read_rate_sheets,
    restore_rate_sheets,
)
from spokehouse.sources.snapshot import read_input, read_stored
from spokehouse.sources.weather import (
    latest_weather,
    read_weather_docs,
    restore_weather_docs,
)

log = logging.getLogger(__name__)

Extract = Callable[[SparkSession], DataFrame]

# Staging tables add lineage columns that trace each row back to its raw records.
STAGED_BIKES = BIKES.plus(file_name="string", line_no="bigint")
STAGED_RATES = RATES.plus(fetch_id="bigint")
STAGED_WEATHER = WEATHER.plus(
    conditions="string", description="string", fetch_id="bigint"
)
STAGED_USAGE = USAGE.plus(n_trips="bigint", last_landed_at="timestamp")


@dataclass(frozen=True)
class Load:
    """A stage-and-merge load for one table. The two steps share only the staging table.

    ``extract`` is called only during staging, so a restart can merge without the source data.
    ``staged_as`` overrides the staging table's name or adds columns. Set ``unique_keys`` when
    ``extract`` guarantees unique keys, to skip the duplicate check. With ``only_changes``, rows
    already present in a date-partitioned target are skipped and keep their audit timestamps.
    """

    target: TableSpec
    extract: Extract
    staged_as: TableSpec | None = None
    unique_keys: bool = False
    only_changes: bool = False

    def staging(self, warehouse: Warehouse) -> ParquetTable:
        return warehouse.staging(self.staged_as or self.target)

    def stage(self, warehouse: Warehouse) -> int:
        """Overwrite staging and record its partitions and daily counts; return the row count."""
        table = warehouse.table(self.target)
        staging = self.staging(warehouse)
        df = self.extract(warehouse.spark)
        observation = Observation()
        metrics = {}
        if table.period:
            metrics["periods"] = collect_set(table.period_name())
        if self.target.key_date:
            metrics["days"] = rows_per_day(self.target.key_date)
        if metrics:
            df = df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        n_staged = staging.replace(df)
        folder = Folder(warehouse.spark, staging.path)
        for name in metrics:
            folder.write_text(f"_{name}.json", json.dumps(observation.get[name]))
        log.info("Staged %d rows for %s", n_staged, self.target.name)
        return n_staged

    def merge(
        self, warehouse: Warehouse, now: datetime, label: str | None = None
    ) -> int:
        """Upsert the staged rows at most once per ``label``; return the rejected row count.

        Rows with duplicate keys are ambiguous, so all of them are routed to the rejected table.
        Only partitions affected by the staged rows are read and rewritten.
        """
        table = warehouse.table(self.target).recovered()
        key = self.target.key
        staged = self.staging(warehouse).read()
        n_rejected = 0
        partitions = self._staged_periods(warehouse)
        day_counts = dict(self._noted(warehouse, "days") or [])
        if not self.unique_keys:
            rejected_table = warehouse.rejected(self.target)
            staged, duplicates = split_duplicate_keys(staged, key)
            n_rejected = rejected_table.replace(duplicates)
            log.info(
                "Rejected %d rows that share a key; see %s",
                n_rejected,
                rejected_table.path,
            )
        if self.only_changes and set(partitions).intersection(table.periods()):
            changed = exclude_matching_rows(staged, table.read(partitions))
            staged, partitions = checkpoint_and_measure(
                changed, collect_set(table.period_name())
            )
            # Discard the recorded counts: they cover all staged rows, not just the changed ones.
            day_counts = None
        merge_fn = partial(
            upsert, source=staged, key=key, now=now, source_days=day_counts
        )
        table.rewrite(partitions, merge_fn, label, arranged=True)
        return n_rejected

    def _staged_periods(self, warehouse: Warehouse) -> list[str] | None:
        if (partitions := self._noted(warehouse, "periods")) is not None:
            return partitions
        return warehouse.table(self.target).periods_of(self.staging(warehouse).read())

    def _noted(self, warehouse: Warehouse, name: str) -> list | None:
        folder = Folder(warehouse.spark, self.staging(warehouse).path)
        file_name = f"_{name}.json"
        return (
            json.loads(folder.read_text(file_name))
            if folder.exists(file_name)
            else None
        )

    def run(self, warehouse: Warehouse, now: datetime) -> DataFrame:
        """Stage and merge, creating the target table if needed, and return the full table."""
        self.stage(warehouse)
        self.merge(warehouse, now)
        return warehouse.table(self.target).read()


def bikes_load(lines: Extract) -> Load:
    """Build the bikes load from the latest price list line for each bike."""
    return Load(
        BIKES, lambda spark: latest_prices(lines(spark)), STAGED_BIKES, unique_keys=True
    )


def rates_load(sheets: Extract, days: DayRange = FEED_DAYS) -> Load:
    """Build the rates load (CZK per currency unit) from the sheets requested for ``days``."""

    def extract(spark: SparkSession) -> DataFrame:
        return latest_rates(sheets(spark).filter(days.contains(col("request_date"))))

    return Load(RATES, extract, STAGED_RATES, unique_keys=True)


def weather_load(docs: Extract, days: DayRange = FEED_DAYS) -> Load:
    """Build the weather load from the latest observation per city and date within ``days``."""

    def extract(spark: SparkSession) -> DataFrame:
        return latest_weather(docs(spark), days)

    return Load(WEATHER, extract, STAGED_WEATHER, unique_keys=True)


def usage_load(
    trips: Extract, stations: Extract, rules: UsageRules = UsageRules()
) -> Load:
    """Build the daily usage load. ``trips`` must return every trip for each date it covers."""

    def extract(spark: SparkSession) -> DataFrame:
        return (
            filter_eligible_trips(trips(spark), stations(spark), rules)
            .groupBy(*USAGE_GROUP)
            .agg(
                F.sum("minutes").alias("minutes_in_use"),
                count("*").alias("n_trips"),
                F.max("landed_at").alias("last_landed_at"),
            )
        )

    return Load(USAGE, extract, STAGED_USAGE)


def lazy_extract(reader: Callable[..., DataFrame], *args) -> Extract:
    """Defer ``reader(spark, *args)`` until the load is staged."""
    return lambda spark: reader(spark, *args)


def working_copy(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec]
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from a snapshot."""
    warehouse = Warehouse.scratch(spark)

    def copy_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        snapshot_df = read_stored(spark, data_dir, spec)
        table.replace(snapshot_df, arranged=table.is_arranged(snapshot_df))

    run_concurrently(spark, copy_table, specs)
    return warehouse


def load_into_snapshot(spark: SparkSession, data_dir: str, load: Load) -> DataFrame:
    """Run a load against a working copy of its snapshot table, copying and staging concurrently."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(load.target)
    snapshot_df = read_stored(spark, data_dir, load.target)
    steps = [partial(table.replace, snapshot_df), partial(load.stage, warehouse)]
    run_concurrently(spark, lambda step: step(), steps)
    load.merge(warehouse, FIRST_RUN)
    return table.read()


def load_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price list files into the bikes table, keeping the latest line for each bike."""
    load = bikes_load(lazy_extract(read_lines, restore_price_lists(spark, data_dir)))
    return load_into_snapshot(spark, data_dir, load)


def load_rates(
    spark: SparkSession, data_dir: str, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Load the rate sheets for a date range into the rates table, as CZK per currency unit."""
    load = rates_load(
        lazy_extract(read_rate_sheets, restore_rate_sheets(spark, data_dir)), days
    )
    return load_into_snapshot(spark, data_dir, load)


def load_weather(
    spark: SparkSession, data_dir: str, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Load the weather files into the weather table, one temperature per city and day."""
    docs = lazy_extract(read_weather_docs, restore_weather_docs(spark, data_dir), days)
    return load_into_snapshot(spark, data_dir, weather_load(docs, days))


def load_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and upsert daily usage, rejecting keys with conflicting station names."""
    load = usage_load(
        lazy_extract(read_input, data_dir, TRIPS),
        lazy_extract(read_input, data_dir, STATIONS),
    )
    return load_into_snapshot(spark, data_dir, load)


def load_signed_lists(
    warehouse: Warehouse, urls: Sequence[str], now: datetime
) -> DataFrame:
    """Load price lists from signed URLs; return the bikes with their source file names.

    If access is denied or a file is missing, staging fails and the bikes table is left unchanged.
    """
    load = bikes_load(lazy_extract(read_signed_lines, urls))
    bikes = load.run(warehouse, now)
    source_files = load.staging(warehouse).read().select("bike_id", "file_name")
    return bikes.join(source_files, "bike_id", "left")


def load_signed_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the price lists from signed URLs and merge them into the bikes table."""
    urls = restore_signed_objects(spark, data_dir)
    return load_signed_lists(working_copy(spark, data_dir, [BIKES]), urls, FIRST_RUN)
