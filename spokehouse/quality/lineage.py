"""Lineage of published values, and previews of the rows each load would stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from spokehouse.operators.dedup import split_duplicate_keys
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import all_not_null, repartition_scan, union_by_name
from spokehouse.plans.exports import USAGE_ORDER
from spokehouse.plans.loads import (
    STAGED_BIKES,
    STAGED_RATES,
    STAGED_USAGE,
    STAGED_WEATHER,
)
from spokehouse.plans.refresh import refresh, restore_snapshot
from spokehouse.plans.run_log import RETRY_AT_ONCE
from spokehouse.plans.usage import DAILY_USAGE, sum_daily_usage
from spokehouse.schemas import AUDIT_COLUMNS, RATES, USAGE, USAGE_ENRICHED, TableSpec
from spokehouse.settings import (
    CITY,
    CURRENCY,
    FEED_DAYS,
    FIRST_RUN,
    DayRange,
    UsageRules,
)
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.rate_sheets import QUOTE_ORDER, latest_rates
from spokehouse.sources.snapshot import RawInputs
from spokehouse.sources.weather import RECORD_ORDER, latest_weather

PREVIEW = TableSpec(
    "preview",
    {
        "load_name": "string",
        "position": "int",
        **RATES.minus(*AUDIT_COLUMNS).columns,
        **STAGED_WEATHER.minus("fetch_id", *AUDIT_COLUMNS).columns,
        **DAILY_USAGE.columns,
    },
)


def trace_published(
    warehouse: Warehouse, currency: str = CURRENCY, city: str = CITY
) -> DataFrame:
    """Join each curated row with a non-null key to its source records from the latest loads.

    If a load staged nothing for the row, or rejected it, that load's lineage columns are null:
    the published value comes from an earlier load.
    """
    bikes, rates, weather, usage = (
        warehouse.staging(spec).read()
        for spec in (STAGED_BIKES, STAGED_RATES, STAGED_WEATHER, STAGED_USAGE)
    )
    key = list(USAGE.key)
    lines = bikes.withColumnsRenamed(
        {"file_name": "price_file", "line_no": "price_line_no"}
    )
    sheets = rates.filter(col("currency_code") == currency)
    docs = weather.filter(col("city") == city)
    sources = [
        (lines, ["bike_id"], ["price_file", "price_line_no"]),
        (
            sheets.withColumnRenamed("fetch_id", "rate_fetch_id"),
            ["date"],
            ["rate_fetch_id"],
        ),
        (
            docs.withColumnRenamed("fetch_id", "weather_fetch_id"),
            ["date"],
            ["weather_fetch_id"],
        ),
        (split_duplicate_keys(usage, key)[0], key, ["n_trips", "last_landed_at"]),
    ]
    curated = warehouse.table(USAGE_ENRICHED).read().filter(all_not_null(*key))
    lineage = curated.select(*key, "minutes_in_use", "temperature", "bike_price_czk")
    for staged, on, lineage_cols in sources:
        joined = lineage.join(
            broadcast_if_small(staged.select(*on, *lineage_cols)), on, "left"
        )
        lineage = joined.select(*lineage.columns, *lineage_cols)
    return lineage


def trace_curated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every published row to its source trips, price line, rate sheet and weather fetch."""
    warehouse, locations = restore_snapshot(spark, data_dir)
    refresh(warehouse, locations, FIRST_RUN, retry=RETRY_AT_ONCE)
    return trace_published(warehouse)


def _first_rows(rows: DataFrame, order_by: Sequence[str], n_rows: int) -> DataFrame:
    top_rows = rows.orderBy(*order_by).limit(n_rows)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def preview_staged(
    raw: RawInputs,
    rates_per_day: int = 50,
    weather_rows: int = 10,
    usage_rows: int = 10,
    days: DayRange = FEED_DAYS,
    rules: UsageRules = UsageRules(),
) -> DataFrame:
    """Return the first rows that the rate, weather and usage loads would stage, ranked per load."""
    rates = latest_rates(raw.rate_sheets.filter(days.contains(col("request_date"))))
    position = row_number().over(Window.partitionBy("date").orderBy(*QUOTE_ORDER))
    rates = rates.withColumn("position", position)
    weather = latest_weather(repartition_scan(raw.weather_docs), days)
    usage = sum_daily_usage(raw.trips, raw.stations, rules)
    previews = {
        "load_rates": rates.filter(col("position") <= rates_per_day),
        "load_weather": _first_rows(weather, RECORD_ORDER, weather_rows),
        "load_usage": _first_rows(usage, USAGE_ORDER, usage_rows),
    }
    labelled = (df.withColumn("load_name", lit(name)) for name, df in previews.items())
    return PREVIEW.conform(union_by_name(*labelled))


def preview_loads(spark: SparkSession, data_dir: str, **row_counts: int) -> DataFrame:
    """Preview the rows that the rate, weather and usage loads would stage from the snapshot."""
    return preview_staged(RawInputs.of_snapshot(spark, data_dir), **row_counts)
