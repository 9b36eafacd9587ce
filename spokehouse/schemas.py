"""Schemas of the raw inputs and the six warehouse tables."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Prices have up to 14 decimal places, or 17 digits if the decimal point is missing; rates have 10
# significant digits. Temperatures and CZK amounts use the general-purpose decimal type.
PRICE = "decimal(31,14)"
RATE = "decimal(16,13)"
NUMERIC = "decimal(38,9)"

AUDIT_COLUMNS = {"created_at": "timestamp", "updated_at": "timestamp"}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema, unenforced primary key, partitioning and sort order.

    ``dated_by`` partitions the table by month or day of that column. ``filed_by`` partitions it by
    a SQL expression, which must have low cardinality. ``sorted_by`` is the row order when a
    partition's files are read in file name order.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    filed_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote_identifier(col)} {dtype}" for col, dtype in self.columns.items()
        )

    @property
    def key_date(self) -> str | None:
        """The first key column if it is a date, otherwise ``None``."""
        return self.key[0] if self.key and self.columns[self.key[0]] == "date" else None

    def named(self, name: str) -> "TableSpec":
        return replace(self, name=name)

    def plus(self, **columns: str) -> "TableSpec":
        return replace(self, columns={**self.columns, **columns})

    def minus(self, *names: str) -> "TableSpec":
        remaining = {
            name: dtype for name, dtype in self.columns.items() if name not in names
        }
        return replace(self, columns=remaining)

    def only(self, *names: str) -> "TableSpec":
        return replace(self, columns={name: self.columns[name] for name in names})

    def undated(self) -> "TableSpec":
        return replace(self, dated_by=None)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns from ``rows`` in order, cast to their declared types."""
        columns = (
            (quote_identifier(name), dtype) for name, dtype in self.columns.items()
        )
        return rows.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns)
        )

    def read(self, spark: SparkSession, *paths: str, **options: str) -> DataFrame:
        """Read Parquet files with the declared schema, skipping schema inference."""
        return self.conform(
            spark.read.schema(self.ddl).options(**options).parquet(*paths)
        )

    def frame(self, spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
        """Create a single-partition DataFrame from a few metadata rows held on the driver."""
        records = [dict(zip(self.columns, row)) for row in rows]
        if not records:
            return self.empty(spark)
        return self.conform(
            spark.createDataFrame(pa.Table.from_pylist(records))
        ).coalesce(1)

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls = [
            lit(None).cast(dtype).alias(name) for name, dtype in self.columns.items()
        ]
        return spark.range(0).select(nulls).filter(lit(False))

    def check(self, rows: DataFrame) -> None:
        """Raise ``SchemaMismatch`` if a declared column is missing or has the wrong type."""
        actual_types = dict(rows.dtypes)
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: " + "; ".join(mismatches))


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


TRIPS = TableSpec(
    "trips",
    {
        "trip_id": "bigint",
        "start_time": "timestamp",
        "start_station_id": "bigint",
        "start_station_name": "string",
        "end_station_id": "string",
        "bike_id": "string",
        "bike_type": "string",
        "duration_minutes": "bigint",
        "rider_type": "string",
        "landed_at": "timestamp",
    },
    dated_by="start_time",
)
STATIONS = TableSpec(
    "stations", {"station_id": "bigint", "station_name": "string", "status": "string"}
)
PRICE_LINES = TableSpec(
    "price_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
        "landed_at": "timestamp",
    },
)
RATE_SHEETS = TableSpec(
    "rate_sheets",
    {
        "fetch_id": "bigint",
        "request_date": "date",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
WEATHER_DOCS = TableSpec(
    "weather_docs",
    {
        "fetch_id": "bigint",
        "place": "string",
        "start_date": "date",
        "end_date": "date",
        "fetched_at": "timestamp",
        "body": "string",
    },
)

# The arrival timestamp column of each incrementally delivered input.
ARRIVAL_COLUMNS = {
    PRICE_LINES: "landed_at",
    RATE_SHEETS: "fetched_at",
    WEATHER_DOCS: "fetched_at",
    TRIPS: "landed_at",
}

BIKES = TableSpec(
    "bikes",
    {
        "bike_id": "string",
        "manufacturer": "string",
        "price_eur": PRICE,
        **AUDIT_COLUMNS,
    },
    key=("bike_id",),
)
RATES = TableSpec(
    "rates",
    {"date": "date", "currency_code": "string", "rate": RATE, **AUDIT_COLUMNS},
    key=("date", "currency_code"),
)
CURRENCIES = TableSpec(
    "currencies",
    {
        "currency_code": "string",
        "currency": "string",
        "country": "string",
        **AUDIT_COLUMNS,
    },
    key=("currency_code",),
)
WEATHER = TableSpec(
    "weather",
    {"date": "date", "city": "string", "temperature": NUMERIC, **AUDIT_COLUMNS},
    key=("date", "city"),
    dated_by="date",
)
USAGE = TableSpec(
    "usage",
    {
        "date": "date",
        "station_id": "bigint",
        "station_name": "string",
        "bike_id": "string",
        "minutes_in_use": "bigint",
        **AUDIT_COLUMNS,
    },
    key=("date", "station_id", "bike_id"),
    dated_by="date",
)
USAGE_ENRICHED = (
    USAGE.named("usage_enriched")
    .minus(*AUDIT_COLUMNS)
    .plus(
        temperature=NUMERIC,
        manufacturer="string",
        bike_price_czk=NUMERIC,
        **AUDIT_COLUMNS,
    )
)

# The tables loaded from raw inputs, and all tables in the data model.
LOADED_TABLES = (BIKES, RATES, WEATHER, USAGE)
MODEL_TABLES = (*LOADED_TABLES, CURRENCIES, USAGE_ENRICHED)
