"""Reports on fleet value and utilization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    lit,
    trunc,
    try_divide,
)

from spokehouse.functions.dates import utc_day
from spokehouse.operators.rows import all_not_null, union_by_name
from spokehouse.plans.enrichment import enrich_snapshot, price_in_crowns
from spokehouse.plans.gap_filling import deduplicate_daily_values
from spokehouse.schemas import BIKES, RATES, TRIPS, USAGE
from spokehouse.settings import CURRENCY, PriceBounds
from spokehouse.sources.snapshot import read_input, read_stored


def roll_up_by_manufacturer(enriched: DataFrame) -> DataFrame:
    """Roll up rows, bikes, stations and minutes by month and manufacturer, by month and overall."""
    grain = get(lit(["maker", "month", "total"]), bit_count(grouping_id()))
    count_cols = ["n_rows", "n_bikes", "n_stations"]
    rollup = (
        enriched.withColumn("month", trunc("date", "month"))
        .rollup("month", "manufacturer")
        .agg(
            grain.alias("grain"),
            count("*").alias("n_rows"),
            count_distinct("bike_id").alias("n_bikes"),
            count_distinct("station_id").alias("n_stations"),
            F.sum("minutes_in_use").alias("minutes"),
        )
    )
    # Spark's rollup returns no grand total for empty input, so union in a placeholder row.
    placeholder_total = enriched.sparkSession.range(1).select(
        lit("total").alias("grain")
    )
    return (
        union_by_name(rollup, placeholder_total)
        .groupBy("grain", "month", "manufacturer")
        .agg(*(F.max(name).alias(name) for name in (*count_cols, "minutes")))
        .fillna(0, count_cols)
    )


def maker_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ride minutes and bikes in use by month and manufacturer, with totals."""
    return roll_up_by_manufacturer(enrich_snapshot(spark, data_dir))


def _max_price_per_bike(bikes: DataFrame) -> DataFrame:
    bikes_with_id = bikes.filter(col("bike_id").isNotNull())
    return bikes_with_id.groupBy("bike_id").agg(F.max("price_eur").alias("price_eur"))


def cost_per_minute(bikes: DataFrame, trips: DataFrame) -> DataFrame:
    """Divide each bike's price by its total ride minutes; the ratio is null for unused bikes."""
    usage_per_bike = (
        trips.filter(
            all_not_null("bike_id", "start_time") & (col("duration_minutes") > 0)
        )
        .groupBy("bike_id", utc_day("start_time").alias("date"))
        .agg(F.sum("duration_minutes").alias("minutes"))
        .groupBy("bike_id")
        .agg(
            F.sum("minutes").alias("minutes"),
            count("*").alias("n_days"),
            F.max("date").alias("last_ridden"),
        )
    )
    return (
        _max_price_per_bike(bikes)
        .join(usage_per_bike, "bike_id", "left")
        .fillna(0, ["minutes", "n_days"])
        .withColumn(
            "eur_per_minute", try_divide(col("price_eur").cast("double"), "minutes")
        )
    )


def bike_cost_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bike's cost per ride minute, including unused bikes."""
    return cost_per_minute(
        read_stored(spark, data_dir, BIKES), read_input(spark, data_dir, TRIPS)
    )


def compute_fleet_value(
    usage: DataFrame,
    bikes: DataFrame,
    rates: DataFrame,
    currency: str = CURRENCY,
    bounds: PriceBounds = PriceBounds(),
) -> DataFrame:
    """Sum the in-range prices of bikes used each day, in CZK and each currency quoted that day."""
    daily_rates = deduplicate_daily_values(
        rates.filter(col("rate") > 0), "currency_code", "rate"
    )
    fleet_value = (
        usage.select("date", "bike_id")
        .distinct()
        .join(daily_rates.filter(col("currency_code") == currency), "date")
        .join(
            _max_price_per_bike(bikes.filter(bounds.contains(col("price_eur")))),
            "bike_id",
        )
        .groupBy("date")
        .agg(count("*").alias("n_bikes"), F.sum(price_in_crowns()).alias("value_czk"))
    )
    converted = col("value_czk").cast("double") / col("rate").cast("double")
    return fleet_value.join(daily_rates, "date").select(
        "date",
        "currency_code",
        "n_bikes",
        "value_czk",
        converted.alias("value_in_currency"),
    )


def daily_fleet_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily value of bikes in use, in CZK and in every currency with a rate that day."""
    return compute_fleet_value(
        *(read_stored(spark, data_dir, spec) for spec in (USAGE, BIKES, RATES))
    )
