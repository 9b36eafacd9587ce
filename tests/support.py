"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse import schemas
from spokehouse.expected import expected_sql
from spokehouse.schemas import TableSpec
from spokehouse.sources.snapshot import input_path, stored_name

SNAPSHOT_TABLES = (
    schemas.TRIPS,
    schemas.STATIONS,
    schemas.PRICE_LINES,
    schemas.RATE_SHEETS,
    schemas.WEATHER_DOCS,
    *(spec.named(stored_name(spec)) for spec in schemas.LOADED_TABLES),
)


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples, filling missing columns with nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(spec.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(spec.ddl)))


def frame(
    spark: SparkSession, spec: TableSpec | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows, using a table spec or DDL string as the schema."""
    if isinstance(spec, str):
        schema = StructType.fromDDL(spec)
        spec = TableSpec(
            "rows", {field.name: field.dataType.simpleString() for field in schema}
        )
    table = make_arrow_table(spec, rows)
    return spark.createDataFrame(table) if table.num_rows else spec.empty(spark)


def trip(trip_id: int, start: str | None = "2023-01-05 10:00", **changes) -> dict:
    """Build a trip record, overriding fields with `changes`.

    The default is a ten-minute electric round trip from station 1 that counts as usage.
    """
    return {
        "trip_id": trip_id,
        "start_time": start and utc(start),
        "start_station_id": 1,
        "start_station_name": "Main",
        "end_station_id": "1",
        "bike_id": "7",
        "bike_type": "electric",
        "duration_minutes": 10,
        "rider_type": "annual",
        "landed_at": utc("2023-01-06 00:00"),
        **changes,
    }


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return rows.toArrow().to_pylist()


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(rows)]


def assert_rows(rows: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(collect_tuples(rows)) == Counter(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the snapshot tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for spec in SNAPSHOT_TABLES:
        connection.sql(
            f"CREATE VIEW {spec.name} AS FROM '{input_path(data_dir, spec)}'"
        )
    return connection


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named DuckDB reference query against a snapshot and return the result."""
    return connect_duckdb(data_dir).sql(expected_sql(query_name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a small tolerance; all others must match exactly.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    if not actual.select(exact_cols).equals(expected.select(exact_cols)):
        left, right = (
            Counter(zip(*table.select(exact_cols).to_pydict().values()))
            for table in (actual, expected)
        )
        extra = list(left - right)
        missing = list(right - left)
        raise AssertionError(
            f"{len(extra)} extra {extra[:3]}, {len(missing)} lost {missing[:3]}"
        )
    for name in float_cols:
        for left, right in zip(actual[name].to_pylist(), expected[name].to_pylist()):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-9
            ), name


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def list_parquet_files(directory: str | Path) -> list[Path]:
    """List Parquet files recursively, sorted by path, and assert that at least one exists."""
    files = sorted(Path(str(directory).removeprefix("file:")).rglob("*.parquet"))
    assert files
    return files
