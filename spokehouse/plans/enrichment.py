"""Enrich usage with daily temperature, bike manufacturer and bike price in CZK."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, when

from spokehouse.functions.numbers import convert_currency
from spokehouse.operators.dedup import keep_latest_per_key
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import union_by_name
from spokehouse.plans.loads import Load, load_bikes
from spokehouse.schemas import (
    AUDIT_COLUMNS,
    BIKES,
    RATES,
    USAGE,
    USAGE_ENRICHED,
    WEATHER,
)
from spokehouse.settings import CITY, CURRENCY, FIRST_RUN, SECOND_RUN
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.snapshot import read_stored

ENRICHED = USAGE_ENRICHED.minus(*AUDIT_COLUMNS)


@dataclass(frozen=True, eq=False)
class Dimensions:
    """Dimension tables for usage enrichment, with the currency and city to filter them by."""

    bikes: DataFrame
    rates: DataFrame
    weather: DataFrame
    currency: str = CURRENCY
    city: str = CITY

    @classmethod
    def of_snapshot(
        cls,
        spark: SparkSession,
        data_dir: str,
        currency: str = CURRENCY,
        city: str = CITY,
    ) -> "Dimensions":
        tables = (
            read_stored(spark, data_dir, spec) for spec in (BIKES, RATES, WEATHER)
        )
        return cls(*tables, currency, city)

    @classmethod
    def of_warehouse(
        cls, warehouse: Warehouse, currency: str = CURRENCY, city: str = CITY
    ) -> "Dimensions":
        tables = (warehouse.table(spec).read() for spec in (BIKES, RATES, WEATHER))
        return cls(*tables, currency, city)

    @property
    def daily_rates(self) -> DataFrame:
        return self.rates.filter(col("currency_code") == self.currency).select(
            "date", "rate"
        )

    @property
    def daily_weather(self) -> DataFrame:
        return self.weather.filter(col("city") == self.city).select(
            "date", "temperature"
        )

    @property
    def days(self) -> DataFrame:
        """Rate and temperature, pre-joined to avoid shuffling usage on low-cardinality dates."""
        return broadcast_if_small(self.daily_rates.join(self.daily_weather, "date"))


@dataclass(frozen=True, eq=False)
class FixedDimensions(Dimensions):
    """Dimensions whose ``days`` lookup is built once and reused across enrichments."""

    days: DataFrame | None = None

    @classmethod
    def of(cls, dimensions: Dimensions) -> "FixedDimensions":
        return cls(**(vars(dimensions) | {"days": dimensions.days}))


def price_in_crowns() -> Column:
    return convert_currency(col("price_eur"), col("rate"))


def current_bikes(bikes: DataFrame) -> DataFrame:
    """Deduplicate bikes, keeping the most recently updated row per non-null ``bike_id``."""
    valid = bikes.filter(col("bike_id").isNotNull())
    latest = keep_latest_per_key(
        valid, ["bike_id"], ["updated_at", "price_eur", "manufacturer"]
    )
    return latest.select("bike_id", "manufacturer", "price_eur")


def enrich(usage: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Inner join usage to bikes on ``bike_id``, and to rates and weather on ``date``.

    Rows with no match in one of the three are dropped. Duplicate join keys on any side fan out.
    """
    return (
        usage.join(dimensions.days, "date")
        .join(
            dimensions.bikes.select("bike_id", "manufacturer", "price_eur"), "bike_id"
        )
        .withColumn("bike_price_czk", price_in_crowns())
        .select(*ENRICHED.columns)
    )


def enrich_as_of(usage: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Enrich each usage row exactly once with the latest rate and temperature as of its date.

    ``rate_date`` and ``weather_date`` hold the dates of the values used. Unmatched values are null.
    The as-of lookup runs over one row per calendar day rather than over the usage rows.
    """
    as_of_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)

    def forward_fill(value_col: str, source_date_col: str) -> list[Column]:
        value_date = when(col(value_col).isNotNull(), col("date"))
        return [
            last(value_col, ignorenulls=True).over(as_of_window).alias(value_col),
            F.max(value_date).over(as_of_window).alias(source_date_col),
        ]

    calendar = (
        union_by_name(
            dimensions.daily_rates, dimensions.daily_weather, usage.select("date")
        )
        .filter(col("date").isNotNull())
        .groupBy("date")
        .agg(F.max("rate").alias("rate"), F.max("temperature").alias("temperature"))
        .select(
            "date",
            *forward_fill("rate", "rate_date"),
            *forward_fill("temperature", "weather_date")
        )
    )
    return (
        usage.join(broadcast_if_small(calendar), "date", "left")
        .join(broadcast_if_small(current_bikes(dimensions.bikes)), "bike_id", "left")
        .withColumn("bike_price_czk", price_in_crowns())
        .select(*ENRICHED.columns, "rate_date", "weather_date")
    )


def enrichment_load(usage: DataFrame, dimensions: Dimensions) -> Load:
    """Build the load for the curated enriched usage table."""
    return Load(USAGE_ENRICHED, lambda spark: enrich(usage, dimensions))


def enrich_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a snapshot's usage without writing it, so reports benefit from column pruning."""
    return enrich(
        read_stored(spark, data_dir, USAGE), Dimensions.of_snapshot(spark, data_dir)
    )


def enriched_usage(
    spark: SparkSession, data_dir: str, currency: str = CURRENCY, city: str = CITY
) -> DataFrame:
    """Rebuild the enriched usage staging table with temperature, manufacturer and CZK price."""
    warehouse = Warehouse.scratch(spark)
    dimensions = Dimensions.of_snapshot(spark, data_dir, currency, city)
    enrichment_load(read_stored(spark, data_dir, USAGE), dimensions).stage(warehouse)
    return warehouse.staging(USAGE_ENRICHED).read()


def enriched_usage_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich usage with an as-of join, preserving row count and forward-filling missing dates."""
    usage = read_stored(spark, data_dir, USAGE)
    return enrich_as_of(usage, Dimensions.of_snapshot(spark, data_dir))


def publish_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated table, load a new price list, and publish again an hour later."""
    warehouse = Warehouse.scratch(spark)
    usage = read_stored(spark, data_dir, USAGE)
    dimensions = Dimensions.of_snapshot(spark, data_dir)
    enrichment_load(usage, dimensions).run(warehouse, FIRST_RUN)
    updated_dimensions = replace(dimensions, bikes=load_bikes(spark, data_dir))
    return enrichment_load(usage, updated_dimensions).run(warehouse, SECOND_RUN)
