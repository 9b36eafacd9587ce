"""Daily usage: round-trip minutes per bike and station."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spokehouse.functions.dates import start_of_day, utc_day
from spokehouse.plans.trips import is_round_trip
from spokehouse.schemas import AUDIT_COLUMNS, STATIONS, TRIPS, USAGE
from spokehouse.settings import UsageRules
from spokehouse.sources.snapshot import read_input

# Finer grain than the usage table's key: a station with two names on one day produces two rows.
USAGE_GROUP = ("date", "station_id", "station_name", "bike_id")
DAILY_USAGE = USAGE.minus(*AUDIT_COLUMNS)


def trip_conditions(rules: UsageRules) -> dict[str, Column]:
    """Return the trip-level conditions an eligible trip must meet, keyed by rejection reason."""
    return {
        "not_round_trip": is_round_trip(),
        f"not_{rules.bike_type}": col("bike_type") == rules.bike_type,
        "too_early": col("start_time") >= start_of_day(rules.since),
    }


def filter_eligible_trips(
    trips: DataFrame, stations: DataFrame, rules: UsageRules
) -> DataFrame:
    """Return the trips that count as usage, with the ``USAGE_GROUP`` columns and ``minutes``.

    A station listed twice in ``stations`` has its trips' minutes doubled. Stations are aggregated
    to one count per id first, so the join never fans out.
    """
    station_counts = (
        stations.filter(col("status") == rules.status)
        .groupBy("station_id")
        .agg(count("*").alias("n_listings"))
    )
    # Filter in reverse so that the cheap comparisons run before the end station is parsed.
    for condition in reversed(trip_conditions(rules).values()):
        trips = trips.filter(condition)
    return (
        trips.withColumnRenamed("start_station_id", "station_id")
        .withColumnRenamed("start_station_name", "station_name")
        .join(station_counts, "station_id")
        .withColumn("date", utc_day("start_time"))
        .withColumn("minutes", col("duration_minutes") * col("n_listings"))
    )


def sum_daily_usage(
    trips: DataFrame, stations: DataFrame, rules: UsageRules = UsageRules()
) -> DataFrame:
    """Sum minutes by start date, station, station name and bike. Trips are not split by day."""
    eligible_trips = filter_eligible_trips(trips, stations, rules)
    return eligible_trips.groupBy(*USAGE_GROUP).agg(
        F.sum("minutes").alias("minutes_in_use")
    )


def daily_usage(
    spark: SparkSession, data_dir: str, rules: UsageRules = UsageRules()
) -> DataFrame:
    """Sum the daily round-trip minutes of each electric bike at each active station."""
    trips, stations = (read_input(spark, data_dir, spec) for spec in (TRIPS, STATIONS))
    return sum_daily_usage(trips, stations, rules)
