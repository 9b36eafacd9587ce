"""Fetch rates and weather from the feeds, then refresh the warehouse."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    zeroifnull,
)

from spokehouse.operators.calendar import date_spine
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.plans.loads import working_copy
from spokehouse.plans.refresh import LoadReport, Locations, default_run_id, refresh
from spokehouse.plans.run_log import RETRY_AT_ONCE, RetryPolicy, RunLog, TaskFailed
from spokehouse.schemas import (
    LOADED_TABLES,
    RATE_SHEETS,
    RATES,
    STATIONS,
    TRIPS,
    USAGE_ENRICHED,
    WEATHER,
    TableSpec,
)
from spokehouse.session import checkpoint, run_concurrently
from spokehouse.settings import FEED_DAYS, FIRST_RUN, PLACE, DayRange
from spokehouse.sinks.table import ParquetTable
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.feeds import (
    ArchivedFeed,
    Feed,
    NothingAnswered,
    fetch,
    with_fetch_ids,
)
from spokehouse.sources.landing import (
    RATE_REQUEST,
    WEATHER_REQUEST,
    archived_range_responses,
)
from spokehouse.sources.price_lists import restore_price_lists
from spokehouse.sources.rate_sheets import quote_lines, write_rate_sheets
from spokehouse.sources.snapshot import input_path, read_input
from spokehouse.sources.weather import parse_observations, write_weather_docs

log = logging.getLogger(__name__)

REQUEST = ("place", "first_day", "last_day")
FETCH_ATTEMPTS = TableSpec(
    "attempts",
    {
        "place": "string",
        "first_day": "date",
        "last_day": "date",
        "request": "string",
        "attempt": "int",
        "succeeded": "boolean",
        "error": "string",
        "body": "string",
    },
)


@dataclass(frozen=True, eq=False)
class FeedFetch:
    """A run's requests to one feed, with the functions that parse and write the responses."""

    name: str
    feed: Feed
    wanted: DataFrame
    parse: Callable[[DataFrame], DataFrame]
    land: Callable[[DataFrame, str], None]

    def perform(self, run: RunLog, now: datetime, retry: RetryPolicy) -> int:
        """Fetch with retries, write the successful responses and return their count.

        A request succeeds when its response parses to at least one row. Each round of attempts is
        persisted, so a restart skips successful requests. A restart uses the remaining retry
        budget, or gets a new one if the previous budget was exhausted.
        """
        attempts = attempts_table(run, self.name).recovered()
        last_attempt = attempts.read().agg(F.max("attempt")).first()[0] or 0
        max_attempts = retry.retries + 1
        for attempt_index in range(
            last_attempt, (last_attempt // max_attempts + 1) * max_attempts
        ):
            completed = attempts.read().filter("succeeded").select("request")
            pending = self.wanted.join(
                completed, self.feed.request() == col("request"), "anti"
            )
            if pending.isEmpty():
                break
            if attempt_index > last_attempt:
                time.sleep(retry.delay.total_seconds())
            attempts.append(self._attempt(pending, attempt_index))
        successes = attempts.read().filter("succeeded")
        if not (n_successes := successes.count()):
            raise NothingAnswered(f"The {self.name} feed gave no usable answer")
        self.land(
            _responses_to_documents(with_fetch_ids(successes, now)),
            run.folder / self.name,
        )
        return n_successes

    def _attempt(self, pending: DataFrame, attempt_index: int) -> DataFrame:
        responses = fetch(pending, replace(self.feed, retries=0), attempt_index)
        responses = checkpoint(
            responses.withColumn("fetch_id", monotonically_increasing_id())
        )
        parsed_counts = (
            self.parse(_responses_to_documents(responses)).groupBy("fetch_id").count()
        )
        status_cols = {
            "attempt": lit(attempt_index + 1),
            "succeeded": col("count").isNotNull(),
        }
        return responses.join(parsed_counts, "fetch_id", "left").withColumns(
            status_cols
        )


def _responses_to_documents(responses: DataFrame) -> DataFrame:
    return responses.select(
        "fetch_id", "place", col("first_day").alias("request_date"), "body"
    )


def attempts_table(run: RunLog, feed_name: str) -> ParquetTable:
    """Return the table of a run's attempts and outcomes for the ``rates`` or ``weather`` feed."""
    return ParquetTable(
        run.spark, run.folder.uri, FETCH_ATTEMPTS.named(f"{feed_name}_attempts")
    )


def refresh_from_feeds(
    warehouse: Warehouse,
    rate_feed: Feed,
    weather_feed: Feed,
    now: datetime,
    *,
    price_lists: str,
    trips: str,
    stations: str,
    places: Sequence[str] = (PLACE,),
    days: DayRange = FEED_DAYS,
    run_id: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
    **options,
) -> dict[str, LoadReport]:
    """Fetch rates per day and weather per place, then ``refresh`` from only those responses.

    Dates with no valid response keep their stored rates. If a feed returns no valid responses, the
    run fails before any table is modified. Each fetch is tracked as a task in the run log.
    ``options`` are forwarded to ``refresh``.
    """
    spark = warehouse.spark
    run_id = run_id or default_run_id(now)
    # Disable task-level retries because fetches already retry individual requests.
    run = RunLog(warehouse, run_id, RetryPolicy(retries=0))
    day = col("date")
    null_place = lit(None).cast("string")
    rate_requests = date_spine(spark, days).withColumns(
        dict(zip(REQUEST, (null_place, day, day)))
    )
    place_ranges = [(place, days.first, days.last) for place in dict.fromkeys(places)]
    weather_requests = FETCH_ATTEMPTS.only(*REQUEST).frame(spark, place_ranges)
    fetches = [
        FeedFetch(RATES.name, rate_feed, rate_requests, quote_lines, write_rate_sheets),
        FeedFetch(
            WEATHER.name,
            weather_feed,
            weather_requests,
            parse_observations,
            write_weather_docs,
        ),
    ]

    def run_fetch_task(task: FeedFetch) -> int:
        return run.once(f"fetch_{task.name}", lambda: task.perform(run, now, retry))

    run_concurrently(spark, run_fetch_task, fetches)
    locations = Locations(
        price_lists, *(run.folder / f.name for f in fetches), trips, stations
    )
    return refresh(
        warehouse, locations, now, days=days, run_id=run_id, retry=retry, **options
    )


def _attempts_by_day(run: RunLog, feed_name: str, output_col: str) -> DataFrame:
    request_dates = explode(sequence("first_day", "last_day")).alias("date")
    attempts = attempts_table(run, feed_name).read().select(request_dates, "attempt")
    return broadcast_if_small(
        attempts.groupBy("date").agg(F.max("attempt").alias(output_col))
    )


def fetch_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch rates and weather with retries, then load, enrich and publish, all in one run."""
    sheets = read_input(spark, data_dir, RATE_SHEETS).withColumnRenamed(
        "request_date", "date"
    )
    setup_steps = [
        lambda: working_copy(spark, data_dir, LOADED_TABLES),
        lambda: ArchivedFeed.of(sheets, RATE_REQUEST),
        lambda: ArchivedFeed.of(
            archived_range_responses(spark, data_dir), WEATHER_REQUEST
        ),
        lambda: restore_price_lists(spark, data_dir),
    ]
    warehouse, *feeds, price_lists = run_concurrently(
        spark, lambda step: step(), setup_steps
    )
    paths = {spec.name: input_path(data_dir, spec) for spec in (TRIPS, STATIONS)}
    try:
        refresh_from_feeds(
            warehouse,
            *feeds,
            FIRST_RUN,
            price_lists=price_lists,
            retry=RETRY_AT_ONCE,
            **paths,
        )
    except TaskFailed as exc:
        if not isinstance(exc.__cause__, NothingAnswered):
            raise
        log.error("%s, and nothing was published: %s", exc, exc.__cause__)

    run = RunLog(warehouse, default_run_id(FIRST_RUN))
    df = warehouse.table(USAGE_ENRICHED).read()
    for spec, attempts_col in {
        RATES: "rate_attempts",
        WEATHER: "weather_attempts",
    }.items():
        df = df.join(_attempts_by_day(run, spec.name, attempts_col), "date", "left")
        df = df.withColumn(attempts_col, zeroifnull(attempts_col))
    return df
