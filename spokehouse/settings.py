"""Business parameters for the warehouse and their defaults."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column


@dataclass(frozen=True)
class DayRange:
    """Inclusive date range from ``first`` to ``last``; empty if ``last`` precedes ``first``."""

    first: date
    last: date

    def contains(self, day: Column) -> Column:
        return day.between(self.first, self.last)


@dataclass(frozen=True)
class UsageRules:
    """Filter criteria for the round trips that count as usage."""

    status: str = "active"
    bike_type: str = "electric"
    since: date = date(2021, 1, 1)


@dataclass(frozen=True)
class PriceBounds:
    """Inclusive range of plausible bike prices, in euros."""

    lowest: Decimal = Decimal(100)
    highest: Decimal = Decimal(1000)

    def contains(self, price: Column) -> Column:
        return price.between(self.lowest, self.highest)


# The price list currency, and the bike system's city as it appears in the weather feed.
CURRENCY = "EUR"
CITY = "Austin, TX, United States"
# Short name for that city, used in weather feed requests.
PLACE = "Austin"

# Date range for which a refresh loads exchange rates and weather.
FEED_DAYS = DayRange(date(2022, 12, 20), date(2023, 2, 3))

# Jobs that replay a snapshot in two batches split it at the start of this day.
CUT_OFF = date(2023, 2, 1)

# Fixed row timestamps that keep snapshot replays deterministic.
FIRST_RUN = datetime(2024, 3, 5, 2, tzinfo=timezone.utc)
SECOND_RUN = FIRST_RUN + timedelta(hours=1)
