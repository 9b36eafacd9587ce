"""Read text files as numbered lines or as whole documents."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    zeroifnull,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from spokehouse.filesystem import Folder
from spokehouse.functions.text import decode_utf8
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import checkpoint
from spokehouse.tasks import map_batches

# A large file may arrive in parts: ``list.txt``, then ``list.txt.from-line-1000001`` and so on.
CONTINUATION = ".from-line-"
_CONTINUATION_SUFFIX = r"\.from-line-([0-9]+)\z"


def unescape_name(name: Column | str) -> Column:
    """URL-decode a file name from Spark's ``_metadata`` column, preserving literal plus signs."""
    return url_decode(replace(name, lit("+"), lit("%2B")))


def read_documents(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read ``file_name`` and ``body`` for each non-empty UTF-8 file matching a glob pattern.

    Filters on ``file_name`` are pushed down to the file listing, so other files are never opened.
    """
    files_df = spark.read.format("binaryFile").load(folder, pathGlobFilter=pattern)
    return files_df.select(
        unescape_name("_metadata.file_name").alias("file_name"),
        decode_utf8(col("content")).alias("body"),
    )


def read_files(
    files_df: DataFrame, folder: str, files_per_batch: int = 256
) -> DataFrame:
    """Replace each ``file_name``, a path relative to ``folder``, with the file's UTF-8 ``body``."""
    task_folder = Folder(files_df.sparkSession, folder).for_tasks()

    def read_file(name: str) -> bytes:
        with task_folder.open(name) as stream:
            return stream.read()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), files_per_batch):
                chunk = batch.slice(offset, files_per_batch)
                bodies = pa.array(
                    map(read_file, chunk["file_name"].to_pylist()), pa.binary()
                )
                yield chunk.drop_columns("file_name").append_column("body", bodies)

    schema = StructType(list(files_df.drop("file_name").schema)).add("body", "binary")
    return map_batches(files_df, read_partition, schema).withColumn(
        "body", decode_utf8(col("body"))
    )


def scan_lines(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Read LF- or CRLF-terminated lines with the file and split metadata ``number_lines`` needs."""
    return reader.text(location, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def number_lines(raw_df: DataFrame) -> DataFrame:
    """Convert unmodified ``scan_lines`` output to ``file_name``, ``line_no`` and ``line_text``.

    Files of any size are read in parallel splits. A line's number is its position in its split
    plus the line counts of the file's preceding splits, which avoids shuffling the lines.
    The scan is checkpointed because Spark may split the files differently when it replans.
    """
    lines_df = checkpoint(raw_df.withColumn("serial", monotonically_increasing_id()))
    file_name = unescape_name(substring_index("file", "/", -1))
    first_line = regexp_extract(file_name, _CONTINUATION_SUFFIX, 1).try_cast("bigint")
    window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_start = coalesce(first_line, lit(1)) + zeroifnull(
        F.sum("n_lines").over(window)
    )
    splits_df = (
        lines_df.groupBy("file", "split")
        .agg(count("*").alias("n_lines"), F.min("serial").alias("first_serial"))
        .select(
            "file",
            "split",
            regexp_replace(file_name, _CONTINUATION_SUFFIX, "").alias("file_name"),
            (split_start - col("first_serial")).alias("shift"),
        )
    )
    return lines_df.join(broadcast_if_small(splits_df), ["file", "split"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a text file or directory as ``file_name``, ``line_no`` and ``line_text`` rows."""
    return number_lines(scan_lines(spark.read, location))
