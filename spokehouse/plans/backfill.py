"""Resumable backfill of the enriched history from raw inputs."""

from calendar import monthrange
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.operators.dedup import split_duplicate_keys
from spokehouse.plans.enrichment import ENRICHED, Dimensions, enrich
from spokehouse.plans.run_log import RETRY_AT_ONCE, RetryPolicy, RunLog
from spokehouse.plans.trips import trips_starting_on
from spokehouse.plans.usage import DAILY_USAGE, sum_daily_usage
from spokehouse.schemas import BIKES, RATES, USAGE, WEATHER
from spokehouse.session import run_concurrently
from spokehouse.settings import CITY, CURRENCY, UsageRules
from spokehouse.sinks.table import ParquetTable
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.price_lists import latest_prices
from spokehouse.sources.rate_sheets import latest_rates
from spokehouse.sources.snapshot import RawInputs
from spokehouse.sources.weather import latest_weather

HISTORY = ENRICHED.named("enriched_history")
REJECTED_HISTORY = DAILY_USAGE.named("enriched_history_rejects")


def enriched_history(warehouse: Warehouse) -> ParquetTable:
    """Return the ``backfill`` output table, partitioned by month."""
    return replace(warehouse, period="month").table(HISTORY)


def rejected_history(warehouse: Warehouse) -> ParquetTable:
    """Return the table of usage rows rejected for duplicate keys, partitioned by month."""
    return replace(warehouse, period="month").table(REJECTED_HISTORY)


def backfill(
    warehouse: Warehouse,
    raw: RawInputs,
    run_id: str,
    *,
    months: Collection[date] | None = None,
    months_per_step: int = 12,
    rules: UsageRules = UsageRules(),
    currency: str = CURRENCY,
    city: str = CITY,
    retry: RetryPolicy = RetryPolicy(),
) -> list[str]:
    """Rebuild the full history, or only ``months``, and return the months written by this call.

    Raw inputs are read once into staging tables for this run. Each batch then reads only its own
    monthly usage partitions. Rerunning with the same ``run_id`` resumes after the last completed
    month.
    """
    run_log = RunLog(warehouse, run_id, retry)
    staging = Warehouse(
        warehouse.spark, f"{warehouse.root}/backfills/{run_id}", period="month"
    )
    usage = staging.table(DAILY_USAGE)
    bikes, rates, weather = (staging.staging(spec) for spec in (BIKES, RATES, WEATHER))
    trips = (
        trips_starting_on(raw.trips, _days_in_months(months)) if months else raw.trips
    )
    extracts = {
        bikes: latest_prices(raw.price_lines),
        rates: latest_rates(raw.rate_sheets).filter(col("currency_code") == currency),
        weather: _parse_city_weather(raw.weather_docs, city),
        usage: sum_daily_usage(trips, raw.stations, rules),
    }

    def stage_table(table: ParquetTable) -> int:
        return run_log.once(
            f"stage_{table.spec.name}", lambda: table.replace(extracts[table])
        )

    run_concurrently(warehouse.spark, stage_table, extracts)
    dimensions = Dimensions(bikes.read(), rates.read(), weather.read(), currency, city)
    history = enriched_history(warehouse).recovered()
    rejected = rejected_history(warehouse).recovered()
    if months:
        target_months = {month.replace(day=1).isoformat() for month in months}
    else:
        target_months = {*usage.periods(), *history.periods(), *rejected.periods()}

    pending_months = [
        month
        for month in sorted(target_months)
        if not run_log.finished(f"month_{month}")
    ]
    for start in range(0, len(pending_months), months_per_step):
        batch_months = pending_months[start : start + months_per_step]
        accepted, duplicates = split_duplicate_keys(usage.read(batch_months), USAGE.key)
        rejected.replace(duplicates, batch_months)
        history.replace(enrich(accepted, dimensions), batch_months)
        for month in batch_months:
            run_log.record(f"month_{month}")
    return pending_months


def _days_in_months(months: Collection[date]) -> list[date]:
    return [
        month.replace(day=day)
        for month in months
        for day in range(1, monthrange(month.year, month.month)[1] + 1)
    ]


def _parse_city_weather(docs: DataFrame, city: str) -> DataFrame:
    """Parse only documents mentioning the city. The prefilter omits quotes, as CSV doubles them."""
    mentions_city = col("body").contains(max(city.split('"'), key=len))
    return latest_weather(docs.filter(mentions_city)).filter(col("city") == city)


def backfill_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild enriched usage for every day in the raw inputs, without using existing tables."""
    warehouse = Warehouse.scratch(spark)
    backfill(
        warehouse,
        RawInputs.of_snapshot(spark, data_dir),
        "backfill",
        retry=RETRY_AT_ONCE,
    )
    return enriched_history(warehouse).read()
