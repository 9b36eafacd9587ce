"""Data quality checks for the weather and exchange rate feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from spokehouse.functions.numbers import exact_difference
from spokehouse.operators.dedup import keep_latest_per_key
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import all_not_null
from spokehouse.plans.enrichment import Dimensions
from spokehouse.schemas import RATE_SHEETS, USAGE
from spokehouse.sources.rate_sheets import QUOTE_ORDER, quote_lines
from spokehouse.sources.snapshot import read_input, read_stored
from spokehouse.sources.weather import (
    RECORD_ORDER,
    archived_weather_docs,
    parse_observations,
)


def revised_temperatures(docs: DataFrame) -> DataFrame:
    """Return each city and date with more than one distinct reported temperature."""
    sort_key = struct(*RECORD_ORDER)
    min_temp = col("lowest")
    max_temp = col("highest")
    return (
        parse_observations(docs)
        .filter(all_not_null("city", "date", "temperature"))
        .groupBy("city", "date")
        .agg(
            count("*").alias("n_records"),
            min_by("temperature", sort_key).alias("first_temperature"),
            max_by("temperature", sort_key).alias("last_temperature"),
            F.min("temperature").alias("lowest"),
            F.max("temperature").alias("highest"),
        )
        .filter(min_temp < max_temp)
        .withColumn("spread", exact_difference(max_temp, min_temp))
        .drop("lowest", "highest")
    )


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days whose temperature the feed later revised, and by how much."""
    return revised_temperatures(archived_weather_docs(spark, data_dir))


def rate_ages(usage: DataFrame, dimensions: Dimensions, sheets: DataFrame) -> DataFrame:
    """Return each day's priced and unpriced usage, with its latest rate sheet's issue date and age.

    A row is priced if enrichment gives it a price in crowns: its bike has a price, and its day has
    a rate and a weather row. Issue date and age are null if no row is priced or no sheet has a
    quote.
    """
    bikes = (
        dimensions.bikes.filter(col("price_eur").isNotNull())
        .select("bike_id")
        .distinct()
    )
    days = dimensions.days.filter(col("rate").isNotNull()).select("date").distinct()
    quotes = quote_lines(sheets).filter(col("currency_code") == dimensions.currency)
    sheet_dates = keep_latest_per_key(quotes, ["date"], QUOTE_ORDER).select(
        "date", "sheet_date"
    )
    is_priced = all_not_null("has_price", "has_rate")
    minutes = col("minutes_in_use")
    return (
        usage.filter(col("date").isNotNull())
        .join(
            broadcast_if_small(days.withColumn("has_rate", lit(True))), "date", "left"
        )
        .join(
            broadcast_if_small(bikes.withColumn("has_price", lit(True))),
            "bike_id",
            "left",
        )
        .groupBy("date")
        .agg(
            count_if(is_priced).alias("n_priced"),
            zeroifnull(F.sum(when(is_priced, minutes))).alias("priced_minutes"),
            count_if(~is_priced).alias("n_unpriced"),
            zeroifnull(F.sum(when(~is_priced, minutes))).alias("unpriced_minutes"),
        )
        .join(sheet_dates, "date", "left")
        .withColumn("sheet_date", when(col("n_priced") > 0, col("sheet_date")))
        .withColumn("age_days", datediff("date", "sheet_date"))
    )


def usage_on_stale_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much usage is priced from stale rate sheets, which the rates table cannot show."""
    usage = read_stored(spark, data_dir, USAGE)
    sheets = read_input(spark, data_dir, RATE_SHEETS)
    return rate_ages(usage, Dimensions.of_snapshot(spark, data_dir), sheets)
