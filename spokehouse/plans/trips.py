"""Trip logic shared by all jobs: deduplication, end station parsing and routes."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, sort_array, unix_date

from spokehouse.functions.dates import start_of_day, utc_day
from spokehouse.functions.numbers import parse_integer
from spokehouse.operators.dedup import keep_latest_per_key
from spokehouse.operators.rows import all_not_null
from spokehouse.schemas import TRIPS
from spokehouse.sources.snapshot import read_input

# Keep the latest arrival. The other columns break ties, so the result is independent of row order.
VERSION_ORDER = ("landed_at", *TRIPS.minus("trip_id", "landed_at").columns)
RIDE_ORDER = ("start_time", "trip_id")
ROUTE = ("from_station_id", "to_station_id")


def parse_end_station_id() -> Column:
    """Parse the end station id as an integer; null for any other text, including ``12.0``."""
    return parse_integer(col("end_station_id"))


def is_round_trip() -> Column:
    """Return whether a trip ended at its start station; null if either station is unknown."""
    return col("start_station_id") == parse_end_station_id()


def with_route(trips: DataFrame) -> DataFrame:
    """Add ``from_station_id`` and ``to_station_id``, dropping trips where either is null."""
    route_cols = dict(zip(ROUTE, (col("start_station_id"), parse_end_station_id())))
    return trips.withColumns(route_cols).filter(all_not_null(*ROUTE))


def start_days(trips: DataFrame) -> list[date]:
    """Return the distinct UTC start dates of the trips in ascending order."""
    return trips.agg(sort_array(collect_set(utc_day("start_time")))).first()[0]


def trips_starting_on(trips: DataFrame, days: list[date]) -> DataFrame:
    """Filter trips by start date. The range filter on the raw timestamp enables file skipping."""
    if not days:
        return trips.limit(0)
    start = col("start_time")
    in_range = (start >= start_of_day(min(days))) & (
        start < start_of_day(max(days)) + timedelta(days=1)
    )
    epoch_days = [(day - date(1970, 1, 1)).days for day in days]
    return trips.filter(in_range & unix_date(utc_day(start)).isin(epoch_days))


def latest_versions(trips: DataFrame) -> DataFrame:
    """Return the most recently landed record for each trip, with all columns unchanged."""
    return keep_latest_per_key(trips, ["trip_id"], VERSION_ORDER)


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips so that re-sent records are not counted twice."""
    return latest_versions(read_input(spark, data_dir, TRIPS))
