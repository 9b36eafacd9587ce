"""Bike price lists: unquoted text with mixed comma, semicolon and pipe delimiters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lag,
    lit,
    pmod,
    repeat,
    row_number,
    size,
    when,
)

from spokehouse.functions.numbers import parse_decimal
from spokehouse.functions.text import field, split_fields
from spokehouse.operators.dedup import keep_latest_per_key
from spokehouse.operators.rows import prevent_filter_pushdown, task_count
from spokehouse.schemas import PRICE, PRICE_LINES
from spokehouse.session import new_work_folder
from spokehouse.sinks.files import write_files
from spokehouse.sources.files import CONTINUATION, read_lines
from spokehouse.sources.snapshot import read_input

SEPARATORS = ",;|"
LINE_END = "\r\n"
LIST_ORDER = ("file_name", "line_no")
MIN_LINES_PER_PART = 20_000


def split_price_lines(
    lines_df: DataFrame, separators: str = SEPARATORS, at_most: int = -1
) -> DataFrame:
    """Drop headers and empty lines, and add the first three fields and ``n_fields``.

    Values are not trimmed or unquoted. Empty or missing fields are null.
    """
    field_names = ("bike_id", "manufacturer", "price_text")
    return (
        lines_df.filter((col("line_no") != 1) & (col("line_text") != ""))
        .withColumn("_fields", split_fields("line_text", separators, at_most))
        .withColumns(
            {name: field("_fields", index) for index, name in enumerate(field_names)}
        )
        .withColumn("n_fields", size("_fields"))
        .drop("_fields")
    )


def parse_price_lines(lines_df: DataFrame, separators: str = SEPARATORS) -> DataFrame:
    """Split lines into at most three fields, preserving decimal commas, and add ``price_eur``."""
    price = parse_decimal(col("price_text"), PRICE, marks=".,")
    fields_df = split_price_lines(lines_df, separators, at_most=3)
    return prevent_filter_pushdown(fields_df.withColumn("price_eur", price))


def latest_prices(lines_df: DataFrame) -> DataFrame:
    """Deduplicate to the last line per bike, even if it is invalid. Null ids form one group."""
    parsed_df = parse_price_lines(lines_df).select(
        "bike_id", "manufacturer", "price_eur", *LIST_ORDER
    )
    return keep_latest_per_key(parsed_df, ["bike_id"], LIST_ORDER)


def write_price_lists(lines_df: DataFrame, folder: str, lines_per_part: int) -> None:
    """Write numbered lines as CRLF files, splitting long lists into parts for parallelism.

    Gaps in the line numbers are filled with empty lines so other lines keep their positions.
    """
    first_line = col("line_no") - pmod(col("line_no") - 1, lit(lines_per_part))
    suffix = when(first_line > 1, concat(lit(CONTINUATION), first_line.cast("string")))
    parts_df = lines_df.withColumn("file_name", concat_ws("", "file_name", suffix))
    prev_line_no = lag("line_no").over(
        Window.partitionBy("file_name").orderBy("line_no")
    )
    n_missing = col("line_no") - coalesce(prev_line_no + 1, first_line)
    text = concat(
        repeat(lit(LINE_END), n_missing.cast("int")), "line_text", lit(LINE_END)
    )
    write_files(
        parts_df.withColumn("text", text).sortWithinPartitions(*LIST_ORDER), folder
    )


def restore_price_lists(spark: SparkSession, data_dir: str) -> str:
    """Restore a snapshot's price lists to a new landing directory in their original format."""
    lines_df = read_input(spark, data_dir, PRICE_LINES)
    folder = new_work_folder(spark, "price-lists")
    write_price_lists(
        lines_df,
        folder,
        max(lines_df.count() // task_count(lines_df), MIN_LINES_PER_PART),
    )
    return folder


def read_price_fields(
    spark: SparkSession, folder: str, separators: str = SEPARATORS
) -> DataFrame:
    """Read each line's first three fields as strings, with file, line number and field count."""
    return split_price_lines(read_lines(spark, folder), separators).drop("line_text")


def scan_multi_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot's price lists as raw fields, keeping file and line number for lineage."""
    return read_price_fields(spark, restore_price_lists(spark, data_dir))


def head_latest_prices(lines_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` of the deduplicated list, ordered by file and line number."""
    head_df = latest_prices(lines_df).orderBy(*LIST_ORDER).limit(n_rows)
    position = row_number().over(Window.orderBy(*LIST_ORDER))
    return head_df.select(
        position.alias("position"), "bike_id", "manufacturer", "price_eur"
    )


def preview_head(spark: SparkSession, data_dir: str, n_rows: int = 20) -> DataFrame:
    """Preview the first rows that the bikes load would stage, to spot-check a batch."""
    return head_latest_prices(read_input(spark, data_dir, PRICE_LINES), n_rows)
