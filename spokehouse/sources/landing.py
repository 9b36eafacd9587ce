"""Persist feed responses to landing directories and tables so later reads never refetch them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, least, lit

from spokehouse.filesystem import Folder
from spokehouse.operators.calendar import date_spine, for_each_day
from spokehouse.operators.dedup import keep_latest_per_key
from spokehouse.schemas import NUMERIC, RATE_SHEETS, WEATHER_DOCS, TableSpec
from spokehouse.session import new_work_folder
from spokehouse.settings import FEED_DAYS, DayRange
from spokehouse.sinks.files import write_files
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.feeds import ANSWER_COLUMNS, Feed, fetch, with_fetch_ids
from spokehouse.sources.rate_sheets import write_rate_sheets
from spokehouse.sources.snapshot import read_input
from spokehouse.sources.weather import (
    RECORD_ORDER,
    parse_observations,
    read_weather_docs,
    restore_weather_docs,
    write_weather_docs,
)

RATE_REQUEST = "daily_rates.txt?date={date:dd.MM.yyyy}"
WEATHER_REQUEST = "{place}/days.csv?from={first_day}&to={last_day}&key={key}"

DAILY_RESPONSES = TableSpec(
    "daily_answers",
    {"date": "date", "request": "string", "answered": "boolean", **ANSWER_COLUMNS},
)
PLACE_OBSERVATIONS = TableSpec(
    "place_observations",
    {
        "place": "string",
        "date": "date",
        "delivered": "boolean",
        "city": "string",
        "temperature": NUMERIC,
        "conditions": "string",
    },
)


def download_rate_sheets(
    spark: SparkSession,
    feed: Feed,
    folder: str,
    now: datetime,
    days: DayRange = FEED_DAYS,
) -> DataFrame:
    """Fetch each ``{date}`` in the range into a landing directory; return one row per request."""
    responses_df = with_fetch_ids(fetch(date_spine(spark, days), feed), now)
    write_rate_sheets(responses_df.withColumnRenamed("date", "request_date"), folder)
    return responses_df.drop("body")


def download_weather_docs(
    places_df: DataFrame,
    feed: Feed,
    folder: str,
    now: datetime,
    days: DayRange = FEED_DAYS,
    days_per_request: int = 366,
) -> DataFrame:
    """Fetch the date range for each ``place`` into a landing directory; return one row per request.

    Requests take ``{place}``, ``{first_day}`` and ``{last_day}``. Long ranges are chunked.
    """
    requests_df = (
        for_each_day(places_df.select("place").distinct(), days, step=days_per_request)
        .withColumnRenamed("date", "first_day")
        .withColumn("last_day", date_add("first_day", days_per_request - 1))
        .withColumn("last_day", least("last_day", lit(days.last)))
    )
    responses_df = with_fetch_ids(fetch(requests_df, feed), now)
    write_weather_docs(responses_df, folder)
    return responses_df.drop("body")


def land_daily_feed(
    warehouse: Warehouse, feed: Feed, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Fetch each day in the range once, write the responses to a table and read them back."""
    table = warehouse.table(DAILY_RESPONSES)
    table.replace(fetch(date_spine(warehouse.spark, days), feed))
    return table.read()


def mirror_rate_feed(sheets_df: DataFrame, folder: str) -> Feed:
    """Build an offline feed by writing each day's latest archived response to its request path."""
    feed = Feed(Folder(sheets_df.sparkSession, folder).uri, RATE_REQUEST, pause=0)
    latest_df = keep_latest_per_key(
        sheets_df.withColumnRenamed("request_date", "date"), ["date"], ["fetch_id"]
    )
    files_df = latest_df.select(
        feed.request().alias("file_name"), col("body").alias("text")
    )
    write_files(files_df.filter(col("text").isNotNull()), folder)
    return feed


def archived_range_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot's weather documents, renaming columns to match the request template."""
    docs_df = read_input(spark, data_dir, WEATHER_DOCS)
    return docs_df.withColumnsRenamed(
        {"start_date": "first_day", "end_date": "last_day"}
    )


def scan_daily_feed(
    spark: SparkSession, data_dir: str, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Fetch each day from a mirror of the rate feed, keeping rows for days with no response."""
    sheets_df = read_input(spark, data_dir, RATE_SHEETS)
    feed = mirror_rate_feed(sheets_df, new_work_folder(spark, "rate-feed"))
    return land_daily_feed(Warehouse.scratch(spark), feed, days).drop(
        "attempts", "error"
    )


def land_range_feed(
    warehouse: Warehouse,
    location: str,
    places_df: DataFrame,
    days: DayRange = FEED_DAYS,
) -> DataFrame:
    """Load one row per ``place`` and day, using the latest record in the responses at ``location``.

    Records are keyed by the requested place, regardless of the city in the response.
    """
    places_df = places_df.select("place").distinct()
    records_df = parse_observations(
        read_weather_docs(warehouse.spark, location, days, places_df)
    )
    latest_df = keep_latest_per_key(
        records_df.filter(days.contains(col("date"))), ["place", "date"], RECORD_ORDER
    )
    daily_df = for_each_day(places_df, days).join(latest_df, ["place", "date"], "left")
    table = warehouse.table(PLACE_OBSERVATIONS)
    table.replace(daily_df.withColumn("delivered", col("record_no").isNotNull()))
    return table.read()


def scan_range_feed(
    spark: SparkSession, data_dir: str, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Return daily observations for every requested place, flagging days with no data."""
    places_df = read_input(spark, data_dir, WEATHER_DOCS)
    location = restore_weather_docs(spark, data_dir)
    return land_range_feed(Warehouse.scratch(spark), location, places_df, days)
