"""Read snapshots: directories of raw inputs and stored tables, each saved as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokehouse.schemas import (
    PRICE_LINES,
    RATE_SHEETS,
    STATIONS,
    TRIPS,
    WEATHER_DOCS,
    TableSpec,
)


def input_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a raw input, such as trips, from the snapshot."""
    return spec.read(spark, input_path(data_dir, spec))


def stored_name(spec: TableSpec) -> str:
    return f"stored_{spec.name}"


def read_stored(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a warehouse table as of the time the snapshot was taken."""
    return read_input(spark, data_dir, spec.named(stored_name(spec)))


@dataclass(frozen=True, eq=False)
class RawInputs:
    """The five raw input DataFrames."""

    price_lines: DataFrame
    rate_sheets: DataFrame
    weather_docs: DataFrame
    trips: DataFrame
    stations: DataFrame

    @classmethod
    def of_snapshot(cls, spark: SparkSession, data_dir: str) -> "RawInputs":
        specs = (PRICE_LINES, RATE_SHEETS, WEATHER_DOCS, TRIPS, STATIONS)
        return cls(*(read_input(spark, data_dir, spec) for spec in specs))
