"""Weather documents: quoted CSV whose columns vary between responses from the feed.

Spark's CSV reader applies one schema to all files by position, which would silently misalign their
columns. Instead, each document is parsed in the JVM using its own header.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    format_number,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    translate,
)

from spokehouse.functions.dates import parse_iso_date
from spokehouse.functions.numbers import parse_decimal
from spokehouse.functions.text import (
    csv_header,
    csv_records,
    csv_unquote,
    null_if_empty,
)
from spokehouse.operators.dedup import keep_latest_per_key
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import (
    all_not_null,
    prevent_filter_pushdown,
    repartition_scan,
    task_count,
)
from spokehouse.schemas import NUMERIC, WEATHER, WEATHER_DOCS, TableSpec
from spokehouse.session import checkpoint, new_work_folder
from spokehouse.settings import DayRange
from spokehouse.sinks.files import write_files
from spokehouse.sinks.table import ParquetTable
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.files import read_files
from spokehouse.sources.snapshot import input_path

log = logging.getLogger(__name__)

# Feed header names: the columns required for an observation, and those stored in the archive.
OBSERVATION_COLUMNS = ("name", "datetime", "temp", "conditions", "description")
MEASUREMENTS = ("temp", "tempmax", "tempmin", "humidity", "precip", "windspeed")
ARCHIVE_COLUMNS = ("name", "datetime", *MEASUREMENTS)
RECORD_ORDER = ("fetch_id", "record_no")

SKIPPED_DOCUMENTS = TableSpec(
    "weather_docs", {"fetch_id": "bigint", "missing": "array<string>"}
)
WEATHER_ARCHIVE = TableSpec(
    "weather_archive",
    {
        **dict.fromkeys(RECORD_ORDER, "bigint"),
        **dict.fromkeys(ARCHIVE_COLUMNS, "string"),
    },
)
MANIFEST = TableSpec(
    "manifest",
    {
        "fetch_id": "bigint",
        "place": "string",
        "first_date": "string",
        "last_date": "string",
    },
)

_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _missing_columns(required: Sequence[str]) -> Column:
    return array_except(lit(list(required)), csv_header("body"))


def extract_csv_columns(
    docs: DataFrame, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Return one row per CSV record in each ``body`` whose header has all ``required`` columns.

    Each row contains the document's other columns, ``record_no``, and ``columns`` as unquoted
    strings. A value is null if the field is empty or missing, or the document lacks the column.
    """
    passthrough_cols = [name for name in docs.columns if name != "body"]
    col_indices = array(
        [array_position("_header", name).cast("int") - 1 for name in columns]
    )
    records = (
        docs.filter(size(_missing_columns(required)) == 0)
        .withColumn("_header", csv_header("body"))
        .withColumn("_places", col_indices)
        .select(
            *passthrough_cols,
            "_places",
            posexplode(csv_records("body")).alias("_index", "_fields"),
        )
    )
    fields = {name: get("_fields", col("_places")[i]) for i, name in enumerate(columns)}
    return records.filter(col("_index") > 0).select(
        *passthrough_cols,
        col("_index").cast("bigint").alias("record_no"),
        *(
            null_if_empty(csv_unquote(text)).alias(name)
            for name, text in fields.items()
        ),
    )


def parse_observations(docs: DataFrame) -> DataFrame:
    """Parse documents with all required columns. Invalid dates and temperatures become null."""
    typed_cols = {
        "datetime": parse_iso_date(col("datetime")),
        "temp": parse_decimal(col("temp"), NUMERIC),
    }
    return prevent_filter_pushdown(
        extract_csv_columns(docs, OBSERVATION_COLUMNS, required=OBSERVATION_COLUMNS)
        .withColumns(typed_cols)
        .withColumnsRenamed({"name": "city", "datetime": "date", "temp": "temperature"})
    )


def skipped_documents(docs: DataFrame) -> DataFrame:
    """Return the documents that ``parse_observations`` skips, with their ``missing`` columns."""
    missing = coalesce(
        _missing_columns(OBSERVATION_COLUMNS), lit(list(OBSERVATION_COLUMNS))
    )
    return docs.select("fetch_id", missing.alias("missing")).filter(size("missing") > 0)


def latest_weather(docs: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Return the latest record for each city and day, even if its temperature is null."""
    records = parse_observations(docs.select("fetch_id", "body")).filter(
        all_not_null(*WEATHER.key)
    )
    if days:
        records = records.filter(days.contains(col("date")))
    return keep_latest_per_key(records, WEATHER.key, RECORD_ORDER)


def _document_path() -> Column:
    """Map fetch 1234567 to ``1/234/567.csv``, limiting each folder to a few thousand entries."""
    return concat(translate(format_number("fetch_id", 0), ",", "/"), lit(".csv"))


def write_weather_docs(docs: DataFrame, folder: str) -> None:
    """Write each response to a file named after its ``fetch_id``, then add it to the manifest.

    The manifest records the requested place and the earliest and latest dates found anywhere in the
    text, regardless of the requested range. A failed fetch is written as an empty file.
    """
    text = coalesce("body", lit(""))
    write_files(
        docs.select(_document_path().alias("file_name"), text.alias("text")), folder
    )
    dates = regexp_extract_all(replace(text, lit('"')), lit(_ISO_DATE_PATTERN), 0)
    entries = docs.withColumn("dates", dates).withColumns(
        {"first_date": array_min("dates"), "last_date": array_max("dates")}
    )
    ParquetTable(docs.sparkSession, folder, MANIFEST).append(entries)


def read_weather_docs(
    spark: SparkSession,
    folder: str,
    days: DayRange | None = None,
    places: DataFrame | None = None,
) -> DataFrame:
    """Read ``fetch_id``, ``place`` and ``body`` for the documents in a landing folder.

    File names come from the manifest, which avoids a directory listing. Only files that match
    ``places`` and whose date range overlaps ``days`` are opened. A path ending in ``.parquet`` is
    instead read as a table with the same three columns.
    """

    def filter_by_place(df: DataFrame) -> DataFrame:
        if places is None:
            return df
        return df.join(broadcast_if_small(places.select("place")), "place", "left_semi")

    if folder.rstrip("/").endswith(".parquet"):
        spec = WEATHER_DOCS.only("fetch_id", "place", "body")
        return filter_by_place(repartition_scan(spec.read(spark, folder)))
    manifest = MANIFEST.read(spark, f"{folder}/{MANIFEST.name}")
    entries = filter_by_place(manifest).repartition(task_count(manifest), "fetch_id")
    if days:
        first = days.first.isoformat()
        last = days.last.isoformat()
        entries = entries.filter(
            (col("last_date") >= first) & (col("first_date") <= last)
        )
    # Retrying a failed write can leave duplicate manifest entries.
    files = entries.select("fetch_id", "place").distinct()
    return read_files(files.withColumn("file_name", _document_path()), folder)


def archived_weather_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot's weather documents, repartitioned for parallel parsing."""
    return read_weather_docs(spark, input_path(data_dir, WEATHER_DOCS))


def restore_weather_docs(spark: SparkSession, data_dir: str) -> str:
    """Write a snapshot's weather documents to a new landing folder, one file per fetch."""
    folder = new_work_folder(spark, "weather-docs")
    write_weather_docs(archived_weather_docs(spark, data_dir), folder)
    return folder


def read_observations(warehouse: Warehouse, folder: str) -> DataFrame:
    """Read observations from a landing folder. Count skipped documents and save them as rejects."""
    docs = checkpoint(read_weather_docs(warehouse.spark, folder).drop("place"))
    rejects_table = warehouse.rejected(SKIPPED_DOCUMENTS)
    n_skipped = rejects_table.replace(skipped_documents(docs).hint("rebalance"))
    log.info("Skipped %d weather documents; see %s", n_skipped, rejects_table.path)
    return parse_observations(docs)


def scan_quoted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather files into typed records, resolving five columns by header name."""
    return read_observations(
        Warehouse.scratch(spark), restore_weather_docs(spark, data_dir)
    )


def archive_batches(
    warehouse: Warehouse, docs: DataFrame, label: str | None = None
) -> DataFrame:
    """Append records from documents with city and date columns to the archive, as strings."""
    archive = warehouse.table(WEATHER_ARCHIVE)
    archive.append(
        extract_csv_columns(docs, ARCHIVE_COLUMNS, required=("name", "datetime")), label
    )
    return archive.read()


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all measurements from the feed in one table, regardless of schema drift."""
    return archive_batches(
        Warehouse.scratch(spark), archived_weather_docs(spark, data_dir)
    )
