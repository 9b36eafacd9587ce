"""Date and timestamp helpers. All dates are in UTC."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    date_from_unix_date,
    floor,
    lit,
    make_dt_interval,
    pmod,
    regexp_extract,
    reverse,
    sequence,
    split,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on ``day``. Filters against it are pushed down to the Parquet scan."""
    return datetime.combine(day, time.min, timezone.utc)


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def hour_start(instant: Column | str) -> Column:
    return timestamp_seconds(_epoch_hour(instant) * SECONDS_PER_HOUR)


def hour_of_day(instant: Column | str) -> Column:
    return pmod(_epoch_hour(instant), lit(24)).cast("int")


def _epoch_hour(instant: Column | str) -> Column:
    return floor(unix_seconds(instant) / SECONDS_PER_HOUR)


def add_minutes(instant: Column | str, minutes: Column | int) -> Column:
    return timestamp_micros(unix_micros(instant) + minutes * MICROS_PER_MINUTE)


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_leading_dotted_date(text: Column) -> Column:
    """Parse a leading ``dd.MM.yyyy`` date, returning null if it is missing or invalid."""
    date_prefix = regexp_extract(text, r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}", 0)
    return parse_iso_date(array_join(reverse(split(date_prefix, r"\.")), "-"))


def days_between(start: Column, end: Column, step: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``start > end``."""
    return when(start <= end, sequence(start, end, make_dt_interval(lit(step))))
