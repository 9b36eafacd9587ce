"""Command-line interface for scheduled and manual runs: ``python -m spokehouse --help``."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from spokehouse import jobs
from spokehouse.operators.rows import union_by_name
from spokehouse.plans.backfill import backfill
from spokehouse.plans.catch_up import fetch_missing_days
from spokehouse.plans.enrichment import Dimensions
from spokehouse.plans.fetching import refresh_from_feeds
from spokehouse.plans.incremental import update_usage, usage_by_day
from spokehouse.plans.loads import load_signed_lists
from spokehouse.plans.maintenance import compact_usage_table, declare_model
from spokehouse.plans.refresh import LoadReport, Locations, refresh
from spokehouse.plans.refresh_new import refresh_new_input
from spokehouse.plans.republish import update_enriched
from spokehouse.plans.run_log import RetryPolicy
from spokehouse.plans.statements import rebuild_from_sql
from spokehouse.schemas import STATIONS, TRIPS
from spokehouse.session import build_session
from spokehouse.settings import CITY, CURRENCY, FEED_DAYS, PLACE, DayRange, UsageRules
from spokehouse.sinks.table import PERIODS
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.feeds import Feed
from spokehouse.sources.files import read_lines
from spokehouse.sources.landing import download_rate_sheets, download_weather_docs
from spokehouse.sources.rate_sheets import read_rate_sheets
from spokehouse.sources.snapshot import RawInputs
from spokehouse.sources.weather import read_weather_docs
from spokehouse.streaming.curated import curated_job
from spokehouse.streaming.dimensions import BIKES_JOB, RATES_JOB, WEATHER_JOB
from spokehouse.streaming.job import Landing, StreamJob
from spokehouse.streaming.trips import (
    TRIP_LOG_JOB,
    build_bike_sessions_job,
    build_station_hours_job,
)
from spokehouse.streaming.usage import build_daily_usage_job

Arguments = argparse.Namespace
AddOption = Callable[..., argparse.Action]

TRIP_INPUTS = ("--trips", "--stations")
RAW_INPUTS = ("--price-lists", "--rate-sheets", "--weather-docs", *TRIP_INPUTS)
BASIC_STREAM_JOBS = {
    "bikes": BIKES_JOB,
    "rates": RATES_JOB,
    "weather": WEATHER_JOB,
    "trip-log": TRIP_LOG_JOB,
    "station-hours": build_station_hours_job(),
    "bike-sessions": build_bike_sessions_job(),
}
USAGE_STREAMS = ("daily-usage", "curated")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.handler(args)


def _download(args: Arguments) -> None:
    """Download a date range from the rate and weather feeds to their landing directories."""
    spark, (rate_feed, weather_feed) = build_session(args.master), _build_feeds(args)
    places_df = spark.createDataFrame(
        [(place,) for place in args.place], "place string"
    )
    rate_requests_df = download_rate_sheets(
        spark, rate_feed, args.rate_sheets, args.now, _build_day_range(args)
    )
    weather_requests_df = download_weather_docs(
        places_df, weather_feed, args.weather_docs, args.now, _build_day_range(args)
    )
    union_by_name(rate_requests_df, weather_requests_df).groupBy(
        "place", "answered", "error"
    ).count().show(truncate=False)
    for name, requests_df in {
        "rate": rate_requests_df,
        "weather": weather_requests_df,
    }.items():
        if requests_df.filter("answered").isEmpty():
            raise SystemExit(f"The {name} feed answered no request")


def _refresh(args: Arguments) -> None:
    """Load all raw inputs, publish the curated table and print each table's row counts."""
    input_paths = (
        args.price_lists,
        args.rate_sheets,
        args.weather_docs,
        args.trips,
        args.stations,
    )
    _print_reports(
        refresh(
            _build_warehouse(args),
            Locations(*input_paths),
            args.now,
            **_run_options(args),
        )
    )


def _fetch_and_refresh(args: Arguments) -> None:
    """Fetch rates and weather, then refresh the warehouse; fail if a feed returns no data."""
    input_paths = {
        "price_lists": args.price_lists,
        "trips": args.trips,
        "stations": args.stations,
    }
    options = {"places": args.place or [PLACE], **input_paths, **_run_options(args)}
    _print_reports(
        refresh_from_feeds(
            _build_warehouse(args), *_build_feeds(args), args.now, **options
        )
    )


def _refresh_incremental(args: Arguments) -> None:
    """Refresh the warehouse using only rows that landed since the last incremental refresh."""
    warehouse = _build_warehouse(args)
    raw_inputs = RawInputs.of_snapshot(warehouse.spark, args.inputs)
    _print_reports(
        refresh_new_input(warehouse, raw_inputs, args.now, **_run_options(args))
    )


def _load_signed_urls(args: Arguments) -> None:
    """Load price lists into the bikes table from a file of signed URLs, one per line."""
    load_signed_lists(
        _build_warehouse(args), Path(args.addresses).read_text().split(), args.now
    )


def _run_options(args: Arguments) -> dict:
    return {
        "days": _build_day_range(args),
        "rules": _build_usage_rules(args),
        "currency": args.currency,
        "city": args.city,
        "run_id": args.run_id,
        "retry": RetryPolicy(args.retries, args.retry_delay),
    }


def _print_reports(reports: dict[str, LoadReport]) -> None:
    print(json.dumps({table: report._asdict() for table, report in reports.items()}))


def _update_usage_incremental(args: Arguments) -> None:
    """Recompute usage only for the days affected by newly landed trips."""
    warehouse = _build_warehouse(args)
    trips_df = TRIPS.read(warehouse.spark, args.trips)
    stations_df = STATIONS.read(warehouse.spark, args.stations)
    updated_days = update_usage(
        warehouse,
        trips_df,
        stations_df,
        args.now,
        args.landed_before,
        _build_usage_rules(args),
    )
    report = {"days": [day.isoformat() for day in updated_days]}
    if args.enrich:
        usage = usage_by_day(warehouse)
        dimensions = Dimensions.of_warehouse(warehouse, args.currency, args.city)
        report["enriched"] = update_enriched(warehouse, usage, dimensions, args.now)
    print(json.dumps(report))


def _backfill(args: Arguments) -> None:
    """Backfill the enriched history from raw inputs; reuse the run ID to resume."""
    warehouse = _build_warehouse(args)
    spark = warehouse.spark
    raw_inputs = RawInputs(
        read_lines(spark, args.price_lists),
        read_rate_sheets(spark, args.rate_sheets),
        read_weather_docs(spark, args.weather_docs),
        TRIPS.read(spark, args.trips),
        STATIONS.read(spark, args.stations),
    )
    enrichment_options = {"currency": args.currency, "city": args.city}
    months = backfill(
        warehouse,
        raw_inputs,
        args.run_id,
        months=args.month,
        rules=_build_usage_rules(args),
        **enrichment_options,
    )
    print(json.dumps({"months": months}))


def _fetch_missing_days(args: Arguments) -> None:
    """Fetch missing days for the rates and weather tables from their web feeds."""
    warehouse = _build_warehouse(args)
    place_city_pairs = args.place or [(PLACE, CITY)]
    places_df = warehouse.spark.createDataFrame(
        place_city_pairs, "place string, city string"
    )
    requests_df = fetch_missing_days(
        warehouse, *_build_feeds(args), places_df, args.now, _build_day_range(args)
    )
    requests_df.groupBy("feed", "answered", "error").count().show(truncate=False)


def _stream(args: Arguments) -> None:
    """Stream newly landed files into a table until caught up, or indefinitely with --every."""
    warehouse = _build_warehouse(args)
    landing = Landing(args.landing, args.files_per_batch)
    _stream_job(args, warehouse).start(
        warehouse, landing, args.every
    ).awaitTermination()


def _stream_job(args: Arguments, warehouse: Warehouse) -> StreamJob:
    if args.table in BASIC_STREAM_JOBS:
        return BASIC_STREAM_JOBS[args.table]
    if not args.stations:
        raise SystemExit(f"The {args.table} stream needs --stations")
    stations_df = STATIONS.read(warehouse.spark, args.stations)
    if args.table == "daily-usage":
        return build_daily_usage_job(stations_df, _build_usage_rules(args))
    return curated_job(stations_df, _build_usage_rules(args), args.currency, args.city)


def _sql(args: Arguments) -> None:
    """Rebuild a result table from a SQL file."""
    tables = dict(args.table)
    parameters = dict(args.parameter)
    rebuild_from_sql(
        _build_warehouse(args), args.name, args.file, tables, parameters
    ).show()


def _register_tables(args: Arguments) -> None:
    """Register the six model tables in a catalog database, or add their new partitions."""
    declare_model(_build_warehouse(args), args.database)


def _compact(args: Arguments) -> None:
    """Compact the usage table to one row per key."""
    compact_usage_table(_build_warehouse(args))


def _list_expired(args: Arguments) -> None:
    """List superseded directories that are past the retention period and safe to delete."""
    for directory in _build_warehouse(args).replaced_folders(
        args.now - timedelta(days=args.keep_days)
    ):
        print(directory)


def _run(args: Arguments) -> None:
    """Run a job on a snapshot directory and preview the result or write it in full."""
    result_df = getattr(jobs, args.job)(build_session(args.master), args.snapshot)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _list(args: Arguments) -> None:
    """List the jobs that run on a snapshot directory."""
    for name in jobs.__all__:
        print(f"{name}: {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _build_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(args.master), args.warehouse, args.period)


def _build_feeds(args: Arguments) -> list[Feed]:
    api_key = os.environ[args.key_variable] if args.key_variable else ""
    endpoints = (args.rate_feed, args.weather_feed)
    return [
        Feed(base_url, template, api_key, args.pause)
        for base_url, template in endpoints
    ]


def _build_day_range(args: Arguments) -> DayRange:
    return DayRange(args.first_day, args.last_day)


def _build_usage_rules(args: Arguments) -> UsageRules:
    return UsageRules(args.status, args.bike_type, args.since)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_warehouse_options(option: AddOption) -> None:
    option("--warehouse", required=True, help="root folder of the tables")
    option(
        "--period",
        choices=PERIODS,
        default="day",
        help="span of a dated table's folders",
    )


def _add_clock_options(option: AddOption) -> None:
    option(
        "--now",
        type=_parse_timestamp,
        default=datetime.now(timezone.utc),
        help="time of the run",
    )


def _add_day_options(option: AddOption) -> None:
    option("--first-day", type=date.fromisoformat, default=FEED_DAYS.first)
    option("--last-day", type=date.fromisoformat, default=FEED_DAYS.last)


def _add_usage_options(option: AddOption) -> None:
    option("--status", default=UsageRules.status, help="of the stations that count")
    option("--bike-type", default=UsageRules.bike_type, help="of the trips that count")
    option(
        "--since",
        type=date.fromisoformat,
        default=UsageRules.since,
        help="first day of usage",
    )


def _add_enrichment_options(option: AddOption) -> None:
    option("--currency", default=CURRENCY, help="of the price lists")
    option("--city", default=CITY, help="as the weather feed spells it")


def _add_retry_options(option: AddOption) -> None:
    option("--run-id", help="that of a stopped run, to resume it")
    option("--retries", type=int, default=RetryPolicy.retries)
    option(
        "--retry-delay",
        type=_parse_seconds,
        default=RetryPolicy.delay,
        metavar="SECONDS",
    )


def _add_feed_options(option: AddOption) -> None:
    option("--rate-feed", nargs=2, required=True, metavar=("BASE", "TEMPLATE"))
    option("--weather-feed", nargs=2, required=True, metavar=("BASE", "TEMPLATE"))
    option("--key-variable", help="environment variable that holds the access key")
    option("--pause", type=float, default=Feed.pause, metavar="SECONDS")
    _add_clock_options(option)
    _add_day_options(option)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokehouse", description="A bike-share warehouse"
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Arguments], None],
        option_groups: Sequence[Callable[[AddOption], None]] = (),
        required_flags: Sequence[str] = (),
    ) -> AddOption:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag in required_flags:
            subparser.add_argument(flag, required=True)
        for add_options in option_groups:
            add_options(subparser.add_argument)
        return subparser.add_argument

    enrichment_groups = [
        _add_warehouse_options,
        _add_usage_options,
        _add_enrichment_options,
    ]

    option = add_command(
        "download", _download, [_add_feed_options], ["--rate-sheets", "--weather-docs"]
    )
    option(
        "--place", action="append", required=True, help="to ask the weather feed for"
    )

    refresh_groups = [*enrichment_groups, _add_retry_options]
    add_command(
        "refresh",
        _refresh,
        [*refresh_groups, _add_clock_options, _add_day_options],
        RAW_INPUTS,
    )

    file_input_flags = ["--price-lists", *TRIP_INPUTS]
    option = add_command(
        "fetch-refresh",
        _fetch_and_refresh,
        [*refresh_groups, _add_feed_options],
        file_input_flags,
    )
    option(
        "--place", action="append", help=f"to ask the weather feed for; default {PLACE}"
    )

    option = add_command(
        "refresh-new",
        _refresh_incremental,
        [*refresh_groups, _add_clock_options, _add_day_options],
    )
    option(
        "--inputs",
        required=True,
        help="folder of the five raw inputs as Parquet tables",
    )

    add_command(
        "load-signed",
        _load_signed_urls,
        [_add_warehouse_options, _add_clock_options],
        ["--addresses"],
    )

    option = add_command(
        "increment",
        _update_usage_incremental,
        [*enrichment_groups, _add_clock_options],
        TRIP_INPUTS,
    )
    option(
        "--enrich",
        action="store_true",
        help="then enrich the periods whose inputs changed",
    )
    option(
        "--landed-before",
        type=_parse_timestamp,
        help="leave later deliveries to the next run",
    )

    option = add_command(
        "backfill", _backfill, enrichment_groups, [*RAW_INPUTS, "--run-id"]
    )
    option(
        "--month",
        type=date.fromisoformat,
        action="append",
        help="a day in it; default all",
    )

    option = add_command(
        "catch-up", _fetch_missing_days, [_add_warehouse_options, _add_feed_options]
    )
    option(
        "--place",
        nargs=2,
        action="append",
        metavar=("PLACE", "CITY"),
        help="asked, answered",
    )

    option = add_command("stream", _stream, enrichment_groups, ["--landing"])
    option("table", choices=[*BASIC_STREAM_JOBS, *USAGE_STREAMS])
    option("--stations", help="needed by the two usage streams")
    option("--files-per-batch", type=int, default=Landing.files_per_batch)
    option("--every", type=_parse_seconds, metavar="SECONDS")

    option = add_command("sql", _sql, [_add_warehouse_options], ["--file", "--name"])
    option("--table", nargs=2, action="append", default=[], metavar=("NAME", "PATH"))
    option(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    add_command("declare", _register_tables, [_add_warehouse_options], ["--database"])
    add_command("compact", _compact, [_add_warehouse_options])

    option = add_command(
        "expired", _list_expired, [_add_warehouse_options, _add_clock_options]
    )
    option("--keep-days", type=float, default=7)

    option = add_command("run", _run)
    option("job", choices=jobs.__all__, metavar="job")
    option("snapshot")
    option("--output", help="a new folder to write the result to, as Parquet")

    add_command("list", _list)
    return parser
