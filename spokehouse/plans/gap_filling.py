"""Fill missing dates in the daily exchange rate and temperature series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff

from spokehouse.operators.calendar import carry_forward, interpolate_gaps
from spokehouse.operators.rows import all_not_null
from spokehouse.schemas import RATES, WEATHER
from spokehouse.sources.snapshot import read_stored


def deduplicate_daily_values(
    rows: DataFrame, series_col: str, value_col: str
) -> DataFrame:
    """Return one non-null value per series and date, taking the maximum for duplicate keys."""
    valid = rows.filter(all_not_null(series_col, "date", value_col))
    return valid.groupBy(series_col, "date").agg(F.max(value_col).alias(value_col))


def forward_fill_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill each currency's rate through the table's latest date, adding its age in days."""
    daily_rates = deduplicate_daily_values(rates, "currency_code", "rate")
    max_date = daily_rates.agg(F.max("date")).scalar()
    return carry_forward(daily_rates, ["currency_code"], until=max_date).select(
        "currency_code",
        "date",
        "rate",
        datediff("date", "known_date").alias("age_days"),
    )


def fill_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the stored rates to one per currency and day, never using future values."""
    return forward_fill_rates(read_stored(spark, data_dir, RATES))


def interpolate_temperatures(weather: DataFrame) -> DataFrame:
    """Interpolate daily temperatures between each city's first and last observation."""
    daily_temperatures = deduplicate_daily_values(weather, "city", "temperature")
    return interpolate_gaps(daily_temperatures, ["city"], "temperature", decimals=2)


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each city's stored temperature series using linear interpolation."""
    return interpolate_temperatures(read_stored(spark, data_dir, WEATHER))
