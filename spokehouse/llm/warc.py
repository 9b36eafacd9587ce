"""Read and write directories of Zstandard-compressed WARC archives."""

import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    ifnull,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    substr,
    when,
)

from spokehouse.filesystem import Folder, TaskFolder
from spokehouse.llm.arrays import SLICE_BYTES, slice_batches
from spokehouse.llm.tables import PAGES, sanitize_text
from spokehouse.llm.warc_format import (
    WarcError,
    find_record,
    format_record,
    read_archive,
    skip_frames,
    write_archive,
)
from spokehouse.operators.dedup import keep_latest_per_key
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import checkpoint, new_work_folder, scratch_folder
from spokehouse.sources.snapshot import read_input
from spokehouse.tasks import map_batches

SUFFIX = ".warc.zst"
SPLIT_BYTES = 128 << 20
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
# Estimated per-record overhead on top of the payload, used to size batches.
_HEADER_BYTES = 1024

_RANGES_SCHEMA = pa.schema(
    {"name": pa.string(), "length": pa.int64(), "start": pa.int64(), "end": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _open(source: TaskFolder, name: str) -> io.BufferedReader:
    return io.BufferedReader(source.open(name), 1 << 20)


def _split_at_frames(
    archives: DataFrame, source: TaskFolder, split_bytes: int
) -> DataFrame:
    """Split archives into frame-aligned byte ranges of about ``split_bytes``, one per task.

    The ranges cover every frame exactly once. Each split finds a candidate first record and scans
    the frame headers from there. A range is aligned if it is the archive's first or starts where
    an aligned range ends. If that chain breaks, due to corruption or an archive nested in a
    payload, the last aligned range is extended to the end of the file.
    """
    n_tasks = archives.agg(F.sum(ceil(col("length") / split_bytes))).first()[0]

    def find_frame_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            limit = min(row["cut"] + split_bytes, row["length"])
            with _open(source, row["name"]) as stream:
                start = find_record(stream, row["cut"], limit) if row["cut"] else 0
                if start is not None:
                    bounds = {"start": start, "end": skip_frames(stream, start, limit)}
                    yield pa.RecordBatch.from_pylist([row | bounds], _RANGES_SCHEMA)

    split_offset = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "cut"
    )
    splits = archives.select("name", "length", split_offset).repartition(n_tasks)
    archive_window = Window.partitionBy("name").orderBy("start")
    is_contiguous = ifnull(col("end") == lead("start").over(archive_window), lit(False))
    n_breaks = count_if(~col("meets_next"))
    preceding_window = archive_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        map_batches(splits, find_frame_ranges, _RANGES_SCHEMA)
        .withColumn("meets_next", is_contiguous)
        .withColumn("begins_right", n_breaks.over(preceding_window) == 0)
        .filter("begins_right")
        .withColumn("end", when(col("meets_next"), col("end")).otherwise(col("length")))
        .select(_RANGES_SCHEMA.names)
        .repartition(n_tasks)
    )


def read_archives(
    spark: SparkSession,
    location: str,
    strict: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read every ``.warc.zst`` file under ``location``, returning one row per record.

    Archives are streamed frame by frame. Those larger than ``split_bytes`` are split across
    tasks, which does not affect the result. ``headers`` has lowercase keys, and ``payload`` is
    null for revisit records. An invalid header, length or digest fails the job in ``strict`` mode;
    otherwise it produces a row with only ``archive``, ``offset`` and ``error`` set. Empty files
    and directories produce no rows.
    """
    folder = Folder(spark, location)
    source = folder.for_tasks()

    def read_range(name: str, start: int, end: int) -> Iterator[dict]:
        with _open(source, name) as stream:
            for offset, record in read_archive(stream, start, end):
                position = {"archive": name, "offset": offset}
                if not isinstance(record, WarcError):
                    yield position | {
                        "record_type": record.headers["warc-type"],
                        "record_id": record.headers["warc-record-id"],
                        "target_uri": record.headers.get("warc-target-uri"),
                        "headers": record.headers,
                        "payload": record.payload,
                    }
                elif strict:
                    raise WarcError(f"{name}, at byte {offset}: {record}")
                else:
                    yield position | {"error": str(record)}

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in read_range(**byte_range):
                rows.append(row)
                n_bytes += len(row.get("payload") or b"") + _HEADER_BYTES
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    # Only file metadata is read here; Spark partitions the listing by file size.
    listing = spark.read.load(
        folder.uri, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    relative_path = substr("path", lit(len(folder.uri) + 2))
    ranges = listing.select(relative_path, "length", lit(0), col("length").alias("end"))
    ranges = ranges.toDF(*_RANGES_SCHEMA.names)
    is_large = col("length") > split_bytes
    if not ranges.filter(is_large).isEmpty():
        split_ranges = _split_at_frames(ranges.filter(is_large), source, split_bytes)
        ranges = ranges.filter(~is_large).union(split_ranges)
    return map_batches(ranges.drop("length"), read_ranges, _RECORDS_SCHEMA)


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id``
    (nulls last) becomes the response record, and the rest, including exact duplicate rows, become
    revisit records. Null html is written as an empty payload, a missing url defaults to
    ``about:blank``, and characters not allowed in a URI are percent-encoded. Large pages are not
    segmented. Other columns are ignored, and empty input writes no files.

    ``location`` must not contain any files. Each task streams one archive to a deterministic file
    name, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(f"{folder.uri} is not empty")
    folder.create()
    target = folder.for_tasks()
    crawl_id = uuid.uuid4()
    warc_date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        if first_row := next(rows, None):
            records = (
                _format_page_record(row, crawl_id, warc_date)
                for row in chain([first_row], rows)
            )
            with target.create(
                f"{TaskContext.get().partitionId():09d}{SUFFIX}"
            ) as stream:
                n_records = write_archive(stream, records)
            yield pa.record_batch({"n_records": [n_records]})

    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url"),
        payload.alias("payload"),
        length(payload).alias("n_bytes"),
        sha2(payload, 256).alias("digest"),
        monotonically_increasing_id().alias("number"),
    )
    with scratch_folder(spark) as scratch:
        # Checkpoint to keep the generated row IDs stable; they distinguish even duplicate rows.
        captures = checkpoint(captures, scratch)
        with_originals = captures.join(
            _find_original_captures(captures, min_revisit_bytes), "digest", "left"
        )
        record_counts = map_batches(with_originals, write_partition, "n_records long")
        return record_counts.agg(F.sum("n_records")).first()[0] or 0


def _find_original_captures(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Select the capture to store as the response record for each duplicated payload."""
    sort_key = struct(
        col("page_id").isNull().alias("unnamed"), "page_id", "url", "number"
    )
    return broadcast_if_small(
        captures.filter(col("n_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("n_captures"))
        .filter(col("n_captures") > 1)
        .drop("n_captures")
    )


def _format_page_record(page: dict, crawl_id: uuid.UUID, warc_date: str) -> bytes:
    def format_record_id(capture: dict) -> str:
        return f"<{uuid.uuid5(crawl_id, str(capture['number'])).urn}>"

    def format_target_uri(capture: dict) -> str:
        return quote(capture["url"], _URI_SAFE_CHARS) or DEFAULT_TARGET_URI

    original = page["original"]
    is_revisit = original is not None and original["number"] != page["number"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": format_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": format_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER.format(page["n_bytes"]).encode()
    if not is_revisit:
        return format_record(headers, block + page["payload"])
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": format_record_id(original),
        "WARC-Refers-To-Target-URI": format_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
    }
    return format_record(headers | revisit_headers, block)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response that each revisit refers to.

    It is null for other record types and for revisits whose response is missing from ``records``.
    """
    records = checkpoint(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter(col("record_type") == "response").select(
        col("record_id").alias("_response_id"), struct(*columns).alias("original")
    )
    responses = checkpoint(
        keep_latest_per_key(responses, ["_response_id"], ["original"])
    )
    join_condition = col("headers")["warc-refers-to"] == col("_response_id")
    revisits = (
        records.filter(is_revisit)
        .join(responses, join_condition, "left")
        .drop("_response_id")
    )
    return revisits.unionByName(records.filter(~is_revisit), allowMissingColumns=True)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then read back and summarize each record."""
    location = new_work_folder(spark, "archives")
    write_archives(
        read_input(spark, data_dir, PAGES), location, datetime.now(timezone.utc)
    )
    records = read_archives(spark, location).select(
        "record_type",
        "record_id",
        "headers",
        col("headers")["page-id"].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return resolve_revisits(records, "page_id", *payload_columns).select(
        "page_id",
        *(coalesce(name, f"original.{name}").alias(name) for name in payload_columns),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )
