"""Reports on daily usage per station."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    median,
    row_number,
    trunc,
    when,
    zeroifnull,
)

from spokehouse.operators.calendar import carry_forward
from spokehouse.operators.rows import all_not_null
from spokehouse.schemas import USAGE
from spokehouse.sources.snapshot import read_stored


def _daily_station_minutes(usage: DataFrame) -> DataFrame:
    """Sum ``minutes`` per station and day, which limits each station to one row per date."""
    valid_usage = usage.filter(all_not_null("station_id", "date"))
    return valid_usage.groupBy("station_id", "date").agg(
        F.sum("minutes_in_use").alias("minutes")
    )


def most_ridden_bikes(usage: DataFrame, n_bikes: int = 3) -> DataFrame:
    """Return the top ``n_bikes`` by minutes per station and month, breaking ties by lowest id."""
    rank_window = Window.partitionBy("month", "station_id").orderBy(
        desc("minutes"), "bike_id"
    )
    return (
        usage.filter(all_not_null(*USAGE.key, "minutes_in_use"))
        .groupBy(trunc("date", "month").alias("month"), "station_id", "bike_id")
        .agg(F.sum("minutes_in_use").alias("minutes"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= n_bikes)
        .select("month", "station_id", "position", "bike_id", "minutes")
    )


def top_bikes_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most ridden bikes for each station and month."""
    return most_ridden_bikes(read_stored(spark, data_dir, USAGE))


def rolling_minutes(usage: DataFrame) -> DataFrame:
    """Return zero-filled daily minutes per station, with rolling 7-day and cumulative sums."""
    daily_minutes = zeroifnull(when(col("date") == col("known_date"), col("minutes")))
    by_date = Window.partitionBy("station_id").orderBy("date")
    last_7d = by_date.rowsBetween(-6, 0)
    to_date = by_date.rowsBetween(Window.unboundedPreceding, 0)
    return (
        carry_forward(_daily_station_minutes(usage), ["station_id"])
        .select("station_id", "date", daily_minutes.alias("minutes"))
        .withColumns(
            {
                "minutes_7d": F.sum("minutes").over(last_7d),
                "minutes_to_date": F.sum("minutes").over(to_date),
            }
        )
    )


def station_rolling_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a gap-filled daily series for each station, with seven-day and running totals."""
    return rolling_minutes(read_stored(spark, data_dir, USAGE))


def find_anomalous_days(
    usage: DataFrame, threshold: float = 5, min_days: int = 7
) -> DataFrame:
    """Return station days over ``threshold`` median absolute deviations from the monthly median.

    Months with fewer than ``min_days`` days, or a median absolute deviation of zero, are skipped.
    """
    month_window = Window.partitionBy("station_id", "month")
    deviation = F.abs(col("minutes") - col("median_minutes"))
    mad = col("mad_minutes")
    return (
        _daily_station_minutes(usage.filter(col("minutes_in_use").isNotNull()))
        .withColumn("month", trunc("date", "month"))
        .withColumn("n_days", count("*").over(month_window))
        .withColumn("median_minutes", median("minutes").over(month_window))
        .withColumn("mad_minutes", median(deviation).over(month_window))
        .filter((col("n_days") >= min_days) & (mad > 0) & (deviation > mad * threshold))
        .drop("month", "n_days")
    )


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a station's minutes are outliers relative to its monthly median."""
    return find_anomalous_days(read_stored(spark, data_dir, USAGE))
