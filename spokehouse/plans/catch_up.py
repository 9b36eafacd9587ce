"""Backfill missing dates in the rates and weather tables from the live feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, substring_index

from spokehouse.operators.calendar import date_spine, missing_spans
from spokehouse.operators.dedup import exclude_matching_keys
from spokehouse.operators.rows import all_not_null, union_by_name
from spokehouse.plans.loads import STAGED_WEATHER, Load, working_copy
from spokehouse.schemas import RATE_SHEETS, RATES, WEATHER, TableSpec
from spokehouse.session import checkpoint, run_concurrently
from spokehouse.settings import CITY, CURRENCY, FEED_DAYS, FIRST_RUN, DayRange
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.feeds import ANSWER_COLUMNS, Feed, fetch, with_fetch_ids
from spokehouse.sources.landing import RATE_REQUEST, WEATHER_REQUEST
from spokehouse.sources.rate_sheets import latest_rates
from spokehouse.sources.snapshot import read_input, read_stored
from spokehouse.sources.weather import archived_weather_docs, latest_weather

# Use separate staging tables so an interrupted refresh can still resume from its staged rows.
FETCHED_RATES = RATES.named("fetched_rates")
FETCHED_WEATHER = STAGED_WEATHER.named("fetched_weather")

FEED_RESPONSES = TableSpec(
    "feed_answers",
    {
        "fetch_id": "bigint",
        "feed": "string",
        "place": "string",
        "first_day": "date",
        "last_day": "date",
        "request": "string",
        "answered": "boolean",
        **ANSWER_COLUMNS,
    },
)


def missing_rate_days(
    rates: DataFrame, days: DayRange, currency: str = CURRENCY
) -> DataFrame:
    """Return each ``date`` in the range that has no exchange rate for the currency."""
    existing = rates.filter(
        (col("currency_code") == currency) & col("rate").isNotNull()
    )
    return exclude_matching_keys(
        date_spine(rates.sparkSession, days), existing, ["date"]
    )


def missing_weather_spans(
    weather: DataFrame, places: DataFrame, days: DayRange
) -> DataFrame:
    """Return each place's date ranges (``first_day`` to ``last_day``) with no temperature.

    ``places`` maps the ``place`` used in feed requests to the ``city`` returned in responses.
    """
    places = (
        places.select("place", "city").filter(all_not_null("place", "city")).distinct()
    )
    existing = weather.filter(
        days.contains(col("date")) & col("temperature").isNotNull()
    )
    place_dates = places.join(
        existing.select("city", "date").distinct(), "city", "left"
    )
    return missing_spans(place_dates, ["place", "city"], days)


def _resolve_requests_from_archive(
    pending: DataFrame, covered: DataFrame, template: str
) -> DataFrame:
    """Build request rows with zero attempts, marking those in ``covered`` as ``answered``."""
    answered = covered.select(*pending.columns, lit(True).alias("answered")).distinct()
    requests = pending.join(answered, pending.columns, "left").fillna(
        {"answered": False}
    )
    return requests.withColumns(
        {"request": Feed("", template).request(), "attempts": lit(0)}
    )


def fetch_missing_days(
    warehouse: Warehouse,
    rate_feed: Feed | DataFrame,
    weather_feed: Feed | DataFrame,
    places: DataFrame,
    now: datetime,
    days: DayRange = FEED_DAYS,
    currency: str = CURRENCY,
) -> DataFrame:
    """Fetch and upsert missing rates and weather within ``days``; return one row per request.

    Rates are requested per ``{date}``, and weather per ``{place}``, ``{first_day}`` and
    ``{last_day}`` of each gap. Responses are persisted before parsing to avoid refetching.
    Existing non-null temperatures are never overwritten, and dates that are still missing are
    requested again on the next call.

    Either feed may be replaced by a DataFrame of archived documents. The full archive is then
    joined to the gaps, and a request is marked ``answered`` if at least one of its dates is filled.
    """
    rates, weather = (
        warehouse.table(spec).recovered().read() for spec in (RATES, WEATHER)
    )
    rate_days = missing_rate_days(rates, days, currency)
    spans = checkpoint(missing_weather_spans(weather, places, days))
    gaps = spans.withColumn("date", explode(sequence("first_day", "last_day")))

    def get_gap_observations(docs: DataFrame) -> DataFrame:
        return latest_weather(docs, days).join(gaps, list(WEATHER.key), "left_semi")

    if isinstance(rate_feed, Feed):
        rate_responses = fetch(rate_days, rate_feed)
    else:
        requested = rate_days.withColumnRenamed("date", "request_date")
        new_rates = checkpoint(
            latest_rates(rate_feed.join(requested, "request_date", "left_semi"))
        )
        covered = new_rates.filter(
            (col("currency_code") == currency) & all_not_null("rate")
        )
        rate_responses = _resolve_requests_from_archive(
            rate_days, covered, RATE_REQUEST
        )
    if isinstance(weather_feed, Feed):
        weather_responses = fetch(spans, weather_feed)
    else:
        new_weather = checkpoint(get_gap_observations(weather_feed))
        valid_weather = new_weather.filter(all_not_null("temperature"))
        covered = gaps.join(valid_weather, list(WEATHER.key), "left_semi")
        weather_responses = _resolve_requests_from_archive(
            spans, covered, WEATHER_REQUEST
        )

    rate_cols = {
        "feed": lit(RATES.name),
        "first_day": col("date"),
        "last_day": col("date"),
    }
    responses = union_by_name(
        FEED_RESPONSES.empty(warehouse.spark),
        rate_responses.withColumns(rate_cols),
        weather_responses.withColumn("feed", lit(WEATHER.name)),
    )
    response_table = warehouse.staging(FEED_RESPONSES)
    response_table.replace(with_fetch_ids(responses, now))

    responses = response_table.read().withColumn("request_date", col("first_day"))
    if isinstance(rate_feed, Feed):
        new_rates = latest_rates(responses.filter(col("feed") == RATES.name))
    if isinstance(weather_feed, Feed):
        new_weather = get_gap_observations(
            responses.filter(col("feed") == WEATHER.name)
        )
    loads = [
        Load(RATES, lambda spark: new_rates, FETCHED_RATES, unique_keys=True),
        Load(WEATHER, lambda spark: new_weather, FETCHED_WEATHER, unique_keys=True),
    ]
    run_concurrently(warehouse.spark, lambda load: load.run(warehouse, now), loads)
    return response_table.read().drop("body", "fetch_id")


def fetch_live_feeds(
    spark: SparkSession,
    data_dir: str,
    rate_feed: Feed | None = None,
    weather_feed: Feed | None = None,
    days: DayRange = FEED_DAYS,
) -> DataFrame:
    """Backfill dates missing from the stored rates and weather; return one row per request.

    Weather is requested for every stored city plus the bike system's city, using the name before
    the first comma. If a feed is omitted, its gaps are filled from the snapshot's full archive.
    """
    if rate_feed is None:
        rate_feed = read_input(spark, data_dir, RATE_SHEETS)
    if weather_feed is None:
        weather_feed = archived_weather_docs(spark, data_dir)
    cities = read_stored(spark, data_dir, WEATHER).select("city")
    cities = cities.union(spark.range(1).select(lit(CITY)))
    places = cities.withColumn("place", substring_index("city", ",", 1))
    warehouse = working_copy(spark, data_dir, [RATES, WEATHER])
    return fetch_missing_days(
        warehouse, rate_feed, weather_feed, places, FIRST_RUN, days
    )
