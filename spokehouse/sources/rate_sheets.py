"""Exchange-rate sheets: a date line, a header, then pipe-delimited quotes with decimal commas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    posexplode,
    regexp_extract,
    size,
    split,
)

from spokehouse.functions.dates import parse_iso_date, parse_leading_dotted_date
from spokehouse.functions.numbers import parse_decimal, unit_rate
from spokehouse.functions.text import field, split_fields
from spokehouse.operators.dedup import keep_latest_per_key
from spokehouse.operators.rows import prevent_filter_pushdown
from spokehouse.schemas import RATE_SHEETS, RATES
from spokehouse.session import new_work_folder
from spokehouse.settings import DayRange
from spokehouse.sinks.files import write_files
from spokehouse.sources.files import read_documents
from spokehouse.sources.snapshot import read_input

# Quote fields are mapped by position; the column names in the sheet's header are ignored.
QUOTE_FIELDS = ("country", "currency", "amount", "currency_code", "quote")
HEADING_LINES = 2
QUOTE_ORDER = ("fetch_id", "line_no")

_FILE_NAME_PATTERN = r"^([0-9-]{10})_(-?[0-9]+)\.txt\z"


def quote_lines(sheets: DataFrame) -> DataFrame:
    """Explode ``fetch_id``, ``request_date`` and ``body`` rows into one raw row per quote line.

    ``date`` is the requested date and ``sheet_date`` the issue date on the first line: on weekends
    the bank returns Friday's sheet. Failed fetches and malformed lines are dropped.
    """
    lines_df = sheets.withColumn(
        "sheet_date", parse_leading_dotted_date(col("body"))
    ).select(
        "fetch_id",
        col("request_date").alias("date"),
        "sheet_date",
        posexplode(split("body", r"\r?\n")).alias("index", "line"),
    )
    return (
        prevent_filter_pushdown(
            lines_df.withColumn("fields", split_fields("line", "|"))
        )
        .filter((col("index") >= HEADING_LINES) & (size("fields") == len(QUOTE_FIELDS)))
        .select(
            "fetch_id",
            (col("index") + 1).cast("bigint").alias("line_no"),
            "date",
            "sheet_date",
            *(
                field("fields", index).alias(name)
                for index, name in enumerate(QUOTE_FIELDS)
            ),
        )
        .filter(col("currency_code").isNotNull())
    )


def parse_rate_sheets(sheets: DataFrame) -> DataFrame:
    """Parse quote lines with ``amount`` and ``rate_for_amount`` as decimals, null if invalid."""
    decimal_columns = {
        "amount": parse_decimal(col("amount"), "decimal(7,0)", marks="", signed=False),
        "rate_for_amount": parse_decimal(
            col("quote"), "decimal(10,3)", marks=",", signed=False
        ),
    }
    return quote_lines(sheets).withColumns(decimal_columns).drop("quote")


def latest_rates(sheets: DataFrame) -> DataFrame:
    """Return CZK per unit by requested date and currency, from the latest fetch's last quote."""
    latest_df = keep_latest_per_key(quote_lines(sheets), RATES.key, QUOTE_ORDER)
    rate = unit_rate(col("quote"), col("amount"))
    return latest_df.select(*RATES.key, rate.alias("rate"), *QUOTE_ORDER)


def write_rate_sheets(sheets: DataFrame, folder: str) -> None:
    """Write each non-null response body to ``<request date>_<fetch id>.txt``."""
    name = format_string("%s_%d.txt", col("request_date").cast("string"), "fetch_id")
    fetched_df = sheets.filter(col("body").isNotNull())
    write_files(
        fetched_df.select(name.alias("file_name"), col("body").alias("text")), folder
    )


def read_rate_sheets(
    spark: SparkSession, folder: str, days: DayRange | None = None
) -> DataFrame:
    """Read ``<request date>_<fetch id>.txt`` files, opening only those within ``days`` if set."""
    day, fetch_id = (
        regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    sheets = read_documents(spark, folder, "????-??-??_*.txt").select(
        fetch_id.try_cast("bigint").alias("fetch_id"),
        parse_iso_date(day).alias("request_date"),
        "body",
    )
    return sheets.filter(days.contains(col("request_date"))) if days else sheets


def restore_rate_sheets(spark: SparkSession, data_dir: str) -> str:
    """Restore a snapshot's rate sheets to a new landing directory, one file per fetch."""
    folder = new_work_folder(spark, "rate-sheets")
    write_rate_sheets(read_input(spark, data_dir, RATE_SHEETS), folder)
    return folder


def scan_rate_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every fetched sheet into typed rows with the request date and issue date."""
    return parse_rate_sheets(
        read_rate_sheets(spark, restore_rate_sheets(spark, data_dir))
    )
