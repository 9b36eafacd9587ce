"""Data quality checks and profiling for the raw trips."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions.dates import add_minutes, utc_day, utc_month
from spokehouse.operators.ordered import with_preceding_max
from spokehouse.operators.rows import all_not_null
from spokehouse.plans.trips import RIDE_ORDER, dedup_trips, parse_end_station_id
from spokehouse.plans.usage import trip_conditions
from spokehouse.schemas import STATIONS, TRIPS
from spokehouse.session import checkpoint
from spokehouse.settings import UsageRules
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.snapshot import input_path, read_input

log = logging.getLogger(__name__)

CLEAN_TRIPS = TRIPS.named("clean_trips")
QUARANTINED_TRIPS = TRIPS.plus(rules="array<string>")

# 2**14 registers give a distinct count with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


class InvalidEndStation(ValueError):
    """Raised when strict validation finds an end station id that is not an integer."""


def with_rule_violations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``rules``: the names of all rules that a trip violates, empty if it is valid."""
    station_ids = stations.select(col("station_id").alias("_listed")).distinct()
    violations = {
        "no_start_time": col("start_time").isNull(),
        "no_bike": col("bike_id").isNull() | (col("bike_id") == ""),
        "unknown_station": col("_listed").isNull(),
        "bad_duration": col("duration_minutes").isNull()
        | (col("duration_minutes") < 0),
        "bad_end_id": col("end_station_id").isNotNull()
        & parse_end_station_id().isNull(),
    }
    rules = array_compact(
        array([when(fails, rule) for rule, fails in violations.items()])
    )
    joined = trips.join(station_ids, col("start_station_id") == col("_listed"), "left")
    return joined.withColumn("rules", rules).drop("_listed")


def screen_trips(
    warehouse: Warehouse, trips: DataFrame, stations: DataFrame, strict: bool = False
) -> DataFrame:
    """Stage valid trips and quarantine invalid ones; return one row per trip and violated rule.

    With ``strict``, an invalid end station id raises after the quarantine is written and before
    the clean table is modified.
    """
    TRIPS.check(trips)
    STATIONS.check(stations)
    checked = with_rule_violations(trips, stations)
    quarantine = warehouse.rejected(QUARANTINED_TRIPS)
    n_failed = quarantine.replace(checked.filter(size("rules") > 0))
    violations = quarantine.read().select(
        "trip_id", "landed_at", explode("rules").alias("rule")
    )
    if strict and (example := violations.filter(col("rule") == "bad_end_id").first()):
        raise InvalidEndStation(
            f"Trip {example.trip_id} has a bad end id; see {quarantine.path}"
        )
    n_clean = warehouse.staging(CLEAN_TRIPS).replace(checked.filter(size("rules") == 0))
    log.info("%d trips are clean and %d are quarantined", n_clean, n_failed)
    return violations


def validate_trips(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the trips' schema and values before loading, and quarantine invalid rows."""
    trips, stations = (
        spark.read.parquet(input_path(data_dir, spec)) for spec in (TRIPS, STATIONS)
    )
    return screen_trips(Warehouse.scratch(spark), trips, stations, strict)


def filter_funnel(
    trips: DataFrame, stations: DataFrame, rules: UsageRules = UsageRules()
) -> DataFrame:
    """Sum trips and minutes by month and ``outcome``: the first failed filter, or ``kept``."""
    station_status = stations.groupBy(col("station_id").alias("start_station_id")).agg(
        bool_or(col("status").eqNullSafe(rules.status)).alias("has_status")
    )
    outcome = when(col("has_status").isNull(), "unknown_station")
    outcome = outcome.when(~col("has_status"), "inactive_station")
    for reason, condition in trip_conditions(rules).items():
        outcome = outcome.when(~condition.eqNullSafe(True), reason)
    return (
        trips.join(station_status, "start_station_id", "left")
        .groupBy(
            utc_month("start_time").alias("month"),
            outcome.otherwise("kept").alias("outcome"),
        )
        .agg(count("*").alias("n_trips"), F.sum("duration_minutes").alias("minutes"))
    )


def trip_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips each daily usage filter excludes, and how many are kept."""
    return filter_funnel(
        read_input(spark, data_dir, TRIPS), read_input(spark, data_dir, STATIONS)
    )


def arrival_lags(trips: DataFrame) -> DataFrame:
    """Count trips by lag in days from start to landing, with the cumulative share at each lag.

    The unpartitioned windows process only one row per lag, regardless of the number of trips.
    """
    start_day = utc_day("start_time")
    n_trips = F.sum("n_trips")
    by_lag = Window.orderBy("lag_days")
    all_lags = by_lag.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        trips.filter(col("start_time").isNotNull())
        .groupBy(datediff(utc_day("landed_at"), start_day).alias("lag_days"))
        .agg(
            count("*").alias("n_trips"), count_distinct(start_day).alias("n_start_days")
        )
        .withColumn("share_arrived", n_trips.over(by_lag) / n_trips.over(all_lags))
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving trips to size the lookback window of an incremental refresh."""
    return arrival_lags(read_input(spark, data_dir, TRIPS))


def summarize_station_names(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return when each station used each name, and the days it overlapped with another name."""
    name_key = ["station_id", "station_name"]
    daily_names = checkpoint(
        trips.filter(
            all_not_null("start_station_id", "start_station_name", "start_time")
        )
        .groupBy(
            col("start_station_id").alias("station_id"),
            col("start_station_name").alias("station_name"),
            utc_day("start_time").alias("date"),
        )
        .agg(
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
            count("*").alias("n_trips"),
        )
    )
    overlap_days = (
        daily_names.groupBy("station_id", "date").count().filter(col("count") > 1)
    )
    listed_names = stations.select(*name_key, lit(True).alias("is_listed")).distinct()
    return (
        daily_names.join(overlap_days, ["station_id", "date"], "left")
        .groupBy(name_key)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_trips").alias("n_trips"),
            count("count").alias("n_shared_days"),
        )
        .join(listed_names, name_key, "left")
        .fillna(False, "is_listed")
    )


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's names in the trips, and the overlaps that cause duplicate usage keys."""
    return summarize_station_names(
        read_input(spark, data_dir, TRIPS), read_input(spark, data_dir, STATIONS)
    )


def find_overlaps(trips: DataFrame) -> DataFrame:
    """Return the rides that start before an earlier ride of the same bike has ended.

    ``earlier_trip_id`` is the earlier ride with the latest end time. Trip ids must be unique.
    """
    duration = col("duration_minutes")
    rides = trips.filter(all_not_null("bike_id", "start_time") & (duration > 0)).select(
        "trip_id",
        "bike_id",
        "start_time",
        add_minutes("start_time", duration).alias("end_time"),
    )
    earlier_ride = col("highest_before")
    return (
        with_preceding_max(
            rides, ["bike_id"], RIDE_ORDER, struct("end_time", "trip_id")
        )
        .filter(col("start_time") < earlier_ride["end_time"])
        .select(
            "trip_id",
            "bike_id",
            "start_time",
            earlier_ride["trip_id"].alias("earlier_trip_id"),
            least("end_time", earlier_ride["end_time"]).alias("overlap_end"),
        )
    )


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping rides of the same bike, which indicate an incorrect id or duration."""
    return find_overlaps(dedup_trips(spark, data_dir))


def profile_columns(rows: DataFrame, group_by: Column) -> DataFrame:
    """Compute exact ``n_rows`` and ``n_null`` and approximate ``n_distinct`` per group and column.

    Takes a single pass and shuffles fixed-size HyperLogLog sketches. Values are hashed first so
    that the sketch supports every data type and counts empty strings, which it otherwise ignores.
    """

    def col_stats(name: str) -> Column:
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_null"),
            hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_LOG_SIZE)).alias(
                "n_distinct"
            ),
        )

    profiles = rows.groupBy(group_by).agg(
        array(*map(col_stats, rows.columns)).alias("_profiles")
    )
    return profiles.select("*", inline("_profiles")).drop("_profiles")


def approx_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every trip column by landing month to detect drift in the source data."""
    trips = read_input(spark, data_dir, TRIPS)
    return profile_columns(trips, utc_month("landed_at").alias("month"))
