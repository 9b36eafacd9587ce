"""Time-based reports built from individual rides."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    percentile_approx,
    pmod,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from spokehouse.functions.dates import SECONDS_PER_DAY, add_minutes, utc_day
from spokehouse.operators.ordered import with_previous, with_running_total
from spokehouse.operators.rows import all_not_null
from spokehouse.plans.trips import RIDE_ORDER, dedup_trips, parse_end_station_id
from spokehouse.schemas import TRIPS
from spokehouse.sources.snapshot import read_input

# A sketch is exact up to 2**13 distinct bikes, with a standard error of 1.1% above that.
BIKE_SKETCH_LOG_SIZE = 13
# A quantile's rank error is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def find_relocations(trips: DataFrame) -> DataFrame:
    """Return trips not starting at their bike's previous end station. Trip ids must be unique."""
    rides = trips.filter(all_not_null("bike_id", "start_time")).select(
        "trip_id",
        "bike_id",
        "start_time",
        col("start_station_id").alias("to_station_id"),
        parse_end_station_id().alias("left_at"),
    )
    payload = struct(
        col("trip_id").alias("previous_trip_id"),
        col("left_at").alias("from_station_id"),
    )
    return (
        with_previous(rides, ["bike_id"], RIDE_ORDER, payload)
        .select("trip_id", "bike_id", "start_time", "previous.*", "to_station_id")
        .filter(col("from_station_id") != col("to_station_id"))
    )


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bikes relocated between consecutive rides, with the origin and destination stations."""
    return find_relocations(dedup_trips(spark, data_dir))


def seconds_per_day(trips: DataFrame) -> DataFrame:
    """Sum the ride seconds that fall within each day, by start station.

    Rides are pre-aggregated by station, first day and last day before being exploded into days.
    """
    start = unix_seconds("start_time")
    last_second = start + col("duration_minutes") * 60 - 1
    spans = (
        trips.filter(
            all_not_null("start_time", "start_station_id")
            & (col("duration_minutes") > 0)
        )
        .groupBy(
            col("start_station_id").alias("station_id"),
            utc_day("start_time").alias("first_day"),
            utc_day(timestamp_seconds(last_second)).alias("last_day"),
        )
        .agg(
            count("*").alias("n_rides"),
            F.sum(pmod(start, lit(SECONDS_PER_DAY))).alias("before_start"),
            F.sum(pmod(-last_second - 1, lit(SECONDS_PER_DAY))).alias("after_end"),
        )
    )
    is_first = col("date") == col("first_day")
    is_last = col("date") == col("last_day")
    seconds = (
        col("n_rides") * SECONDS_PER_DAY
        - when(is_first, col("before_start")).otherwise(0)
        - when(is_last, col("after_end")).otherwise(0)
    )
    return (
        spans.withColumn("date", explode(sequence("first_day", "last_day")))
        .groupBy("date", "station_id")
        .agg(
            F.sum(seconds).alias("seconds_in_use"),
            F.sum("n_rides").alias("n_rides"),
            F.sum(when(is_first, 0).otherwise(col("n_rides"))).alias("n_carried_over"),
        )
    )


def usage_split_at_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate ride time across the days each ride spans, rather than only to its start day."""
    return seconds_per_day(read_input(spark, data_dir, TRIPS))


def daily_peaks(trips: DataFrame, bike_type: str = "electric") -> DataFrame:
    """Return each day's peak concurrent rides, measured at ride starts, and when it first occurs.

    A running total over start and end events gives the count at every instant without a self-join.
    """
    duration = col("duration_minutes")
    rides = trips.filter(
        (col("bike_type") == bike_type) & col("start_time").isNotNull() & (duration > 0)
    )
    events = array(
        struct(col("start_time").alias("instant"), lit(1).alias("change")),
        struct(
            add_minutes("start_time", duration).alias("instant"),
            lit(-1).alias("change"),
        ),
    )
    net_changes = (
        rides.select(inline(events))
        .groupBy("instant")
        .agg(
            count_if(col("change") > 0).alias("n_started"),
            F.sum("change").alias("change"),
        )
    )
    peak_order = struct(col("running_total"), -unix_micros("instant"))
    return (
        with_running_total(net_changes, [], ["instant"], "change")
        .filter(col("n_started") > 0)
        .groupBy(utc_day("instant").alias("date"))
        .agg(
            F.max("running_total").alias("peak_rides"),
            max_by("instant", peak_order).alias("peak_at"),
            F.sum("n_started").alias("n_started"),
        )
    )


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent electric bike rides per day."""
    return daily_peaks(dedup_trips(spark, data_dir))


def active_bikes(trips: DataFrame, n_days: int = 28) -> DataFrame:
    """Count trips per start station and day, and estimate distinct bikes in the last ``n_days``.

    Builds one sketch per station and day, then merges them over a window. A theta sketch depends
    only on the set of input ids, so duplicates and row order do not affect the estimate.
    """
    bike_hash = xxhash64("bike_id")
    by_date = Window.partitionBy("station_id").orderBy(unix_date("date"))
    trailing_window = by_date.rangeBetween(1 - n_days, 0)
    merged_sketch = theta_union_agg("bikes", BIKE_SKETCH_LOG_SIZE).over(trailing_window)
    return (
        trips.filter(all_not_null("start_time", "start_station_id", "bike_id"))
        .groupBy(
            col("start_station_id").alias("station_id"),
            utc_day("start_time").alias("date"),
        )
        .agg(
            count("*").alias("n_trips"),
            theta_sketch_agg(bike_hash, BIKE_SKETCH_LOG_SIZE).alias("bikes"),
        )
        .withColumn(f"bikes_{n_days}d", theta_sketch_estimate(merged_sketch))
        .drop("bikes")
    )


def approx_active_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 28-day distinct bike count for each start station and day."""
    return active_bikes(read_input(spark, data_dir, TRIPS))


def duration_quantiles(trips: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the positive durations, per start station and bike type."""
    estimates = percentile_approx(
        "duration_minutes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        trips.filter(
            col("start_station_id").isNotNull() & (col("duration_minutes") > 0)
        )
        .groupBy(col("start_station_id").alias("station_id"), "bike_type")
        .agg(
            count("*").alias("n_trips"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 ride durations for each start station and bike type."""
    return duration_quantiles(read_input(spark, data_dir, TRIPS))
