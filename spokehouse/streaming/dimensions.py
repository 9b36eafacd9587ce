"""Streaming upserts into the bikes, rates and weather tables.

Each row records its source line or fetch, and is only replaced by a later one. Results are
therefore independent of file arrival order and micro-batch boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.operators.upsert import merge_rows
from spokehouse.schemas import (
    AUDIT_COLUMNS,
    BIKES,
    RATE_SHEETS,
    RATES,
    WEATHER,
    WEATHER_DOCS,
    TableSpec,
)
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.files import number_lines, scan_lines
from spokehouse.sources.price_lists import (
    LIST_ORDER,
    latest_prices,
    restore_price_lists,
)
from spokehouse.sources.rate_sheets import latest_rates
from spokehouse.sources.snapshot import read_stored
from spokehouse.sources.weather import latest_weather
from spokehouse.streaming.job import (
    Landing,
    Source,
    StreamJob,
    parquet_source,
    replay_snapshot_input,
)

LIVE_BIKES = (
    BIKES.named("live_bikes")
    .minus(*AUDIT_COLUMNS)
    .plus(file_name="string", line_no="bigint")
)
LIVE_RATES = RATES.named("live_rates").minus(*AUDIT_COLUMNS).plus(fetch_id="bigint")
LIVE_WEATHER = (
    WEATHER.named("live_weather").minus(*AUDIT_COLUMNS).plus(fetch_id="bigint")
)


def latest_version_job(
    spec: TableSpec,
    source: Source,
    get_latest: Callable[[DataFrame], DataFrame],
    version_cols: Sequence[str],
) -> StreamJob:
    """Build a job that upserts each batch's latest row per key if its version is newer."""

    def process_batch(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
        warehouse.table(spec).fold_in(
            get_latest(batch),
            lambda old, new: merge_rows(old, new, spec.key, version=version_cols),
            label,
        )

    return StreamJob(spec, source, process_batch)


def _parse_latest_prices(scanned: DataFrame) -> DataFrame:
    return latest_prices(number_lines(scanned)).filter(col("bike_id").isNotNull())


BIKES_JOB = latest_version_job(LIVE_BIKES, scan_lines, _parse_latest_prices, LIST_ORDER)
RATES_JOB = latest_version_job(
    LIVE_RATES, parquet_source(RATE_SHEETS), latest_rates, ["fetch_id"]
)
WEATHER_JOB = latest_version_job(
    LIVE_WEATHER, parquet_source(WEATHER_DOCS), latest_weather, ["fetch_id"]
)


def stream_upsert_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert price list files into the bikes table as they arrive."""
    landing = Landing.in_batches(spark, restore_price_lists(spark, data_dir))
    return BIKES_JOB.catch_up(Warehouse.scratch(spark), landing)


def stream_upsert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rate sheets into the rates table, with later fetches overriding earlier ones."""
    landing = replay_snapshot_input(spark, data_dir, RATE_SHEETS, "fetched_at")
    return RATES_JOB.catch_up(Warehouse.scratch(spark), landing)


def stream_upsert_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised temperatures into the stored weather as documents are fetched."""
    warehouse = Warehouse.scratch(spark)
    stored = read_stored(spark, data_dir, WEATHER)
    warehouse.table(LIVE_WEATHER).replace(stored.withColumn("fetch_id", lit(None)))
    landing = replay_snapshot_input(spark, data_dir, WEATHER_DOCS, "fetched_at")
    return WEATHER_JOB.catch_up(warehouse, landing)
