"""Origin-destination flows between stations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from spokehouse.functions.dates import add_minutes, utc_day
from spokehouse.plans.trips import ROUTE, dedup_trips, with_route
from spokehouse.schemas import TRIPS
from spokehouse.session import checkpoint, checkpoint_and_measure
from spokehouse.sources.snapshot import read_input


def count_routes(trips: DataFrame) -> DataFrame:
    """Return ``n_trips`` per origin-destination pair, including round trips."""
    return with_route(trips).groupBy(*ROUTE).agg(count("*").alias("n_trips"))


def flows_between_stations(trips: DataFrame) -> DataFrame:
    """Aggregate rides, electric rides, minutes and share of origin departures per route."""
    flows = checkpoint(
        with_route(trips)
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("n_trips"),
            count_if(col("bike_type") == "electric").alias("n_electric"),
            F.sum("duration_minutes").alias("minutes"),
        )
    )
    origin_totals = flows.groupBy("from_station_id").agg(
        F.sum("n_trips").alias("n_departures")
    )
    return flows.join(origin_totals, "from_station_id").select(
        *flows.columns, (col("n_trips") / col("n_departures")).alias("share_of_origin")
    )


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per route, including the one-way trips excluded from daily usage."""
    return flows_between_stations(read_input(spark, data_dir, TRIPS))


def busy_routes(trips: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return the routes with at least ``1 / share_denominator`` of all ``n_total`` rides.

    Counts are exact. With partial aggregation before the shuffle, this takes a single pass like a
    frequent-items sketch, but avoids the final merge in a single task.
    """
    routes, n_total = checkpoint_and_measure(count_routes(trips), F.sum("n_trips"))
    routes_with_total = routes.withColumn("n_total", lit(n_total).cast("bigint"))
    return routes_with_total.filter(
        col("n_trips") * share_denominator >= col("n_total")
    )


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the station pairs that account for at least 0.2% of all rides."""
    return busy_routes(read_input(spark, data_dir, TRIPS))


def daily_balances(trips: DataFrame) -> DataFrame:
    """Count one-way departures and arrivals per station and day, with cumulative net inflow.

    Arrivals are dated by the ride's end time; null or negative durations are treated as 0.
    """
    origin, destination = map(col, ROUTE)
    end_time = add_minutes("start_time", greatest("duration_minutes", lit(0)))

    def build_event(station: Column, timestamp: Column, delta: int) -> Column:
        day = utc_day(timestamp).alias("date")
        return struct(station.alias("station_id"), day, lit(delta).alias("gain"))

    departure = build_event(origin, col("start_time"), -1)
    events = array(departure, build_event(destination, end_time, 1))
    cumulative_window = Window.partitionBy("station_id").orderBy("date")
    return (
        with_route(trips.filter(col("start_time").isNotNull()))
        .filter(origin != destination)
        .select(inline(events))
        .groupBy("station_id", "date")
        .agg(
            count_if(col("gain") < 0).alias("n_departures"),
            count_if(col("gain") > 0).alias("n_arrivals"),
            F.sum("gain").alias("gain"),
        )
        .withColumn("gain_to_date", F.sum("gain").over(cumulative_window))
    )


def station_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's bike surplus or deficit from one-way rides to guide rebalancing."""
    return daily_balances(dedup_trips(spark, data_dir))
