"""Exact round-trip tests for WARC archives. All pages and archive corruption are synthetic."""

import io
import random
import struct

import duckdb
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql.functions import coalesce, col, spark_partition_id

from spokehouse.expected import expected_sql
from spokehouse.llm.tables import PAGES
from spokehouse.llm.warc import (
    archived_pages,
    read_archives,
    resolve_revisits,
    write_archives,
)
from spokehouse.llm.warc_format import (
    WarcError,
    find_record,
    format_record,
    read_archive,
    write_archive,
)
from tests.llm.support import prose, read_sample_rows, with_conflicting_columns
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_same_table,
    frame,
    collect_tuples,
    utc,
)

NOW = utc("2024-03-05 02:00")
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:1>",
    "WARC-Date": "2024-03-05T02:00:00Z",
    "WARC-Target-URI": "https://example.org/",
}
RECORDS = [format_record(HEADERS, prose(n).encode()) for n in range(50)]


def compressed(content: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def read_blocks_and_errors(archive: bytes, **limits) -> list:
    records = (record for _, record in read_archive(io.BytesIO(archive), **limits))
    return [
        str(record) if isinstance(record, WarcError) else record.block
        for record in records
    ]


def test_writes_one_frame_per_record_using_embedded_dictionary():
    stream = io.BytesIO()
    assert write_archive(stream, RECORDS) == 50
    archive = stream.getvalue()
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    offsets = [offset for offset, _ in read_archive(io.BytesIO(archive))]
    assert (magic, offsets[0]) == (0x184D2A5D, 8 + size)
    decompress = zstandard.ZstdDecompressor(dictionary).decompress
    assert [decompress(archive[offset:]) for offset in offsets] == RECORDS
    assert "cannot be decoded" in read_blocks_and_errors(archive[offsets[0] :])[0]


def test_reads_uncompressed_dictionaries_extension_frames_and_rle_blocks():
    dictionary = zstandard.train_dictionary(2000, RECORDS)
    blocks = [b"", b"x" * 400_000, b"\r\n\r\nWARC/1.1\r\n"]
    frames = [
        compressed(format_record(HEADERS, block), dict_data=dictionary)
        for block in blocks
    ]
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    dict_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    assert read_blocks_and_errors(dict_frame + extension_frame.join(frames)) == blocks


@pytest.mark.parametrize(
    "record, complaint",
    [
        (RECORDS[0].replace(b"WARC/1.1", b"HTTP/1.1"), "does not begin"),
        (RECORDS[0].replace(b"WARC-Date:", b"WARC Date"), "malformed"),
        (format_record(HEADERS | {"WARC-Date": "yesterday"}, b""), "date is malformed"),
        (
            format_record(HEADERS | {"WARC-Record-ID": None}, b""),
            "warc-record-id is missing",
        ),
        (
            format_record(HEADERS | {"WARC-Type": "revisit"}, b""),
            "warc-profile is missing",
        ),
        (format_record(HEADERS | {"WARC-Block-Digest": "sha1:AAAA"}, b""), "digest"),
        (RECORDS[0][:-10] + b"\r\n\r\n", "Content-Length"),
        (RECORDS[0] + RECORDS[1], "Content-Length"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(record, complaint):
    error, valid_block = read_blocks_and_errors(
        compressed(record) + compressed(RECORDS[2])
    )
    assert complaint in error and valid_block == prose(2).encode()


def test_reports_corrupt_and_oversized_frames():
    valid = compressed(RECORDS[0])
    wrong_checksum = valid[:-1] + bytes([valid[-1] ^ 1])
    assert "cannot be decoded" in read_blocks_and_errors(wrong_checksum + valid)[0]
    assert read_blocks_and_errors(valid + valid[:-5])[1:] == [
        "The archive ends within a frame"
    ]
    assert read_blocks_and_errors(valid + b"junk" + valid)[1:] == [
        "No Zstandard frame begins here"
    ]
    assert read_blocks_and_errors(valid, max_record_bytes=500) == [
        "The frame holds more than 500 bytes"
    ]


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "1%.warc.zst").write_bytes(
        compressed(RECORDS[0]) + compressed(b"junk")
    )
    (tmp_path / "empty.warc.zst").touch()
    records_df = read_archives(spark, str(tmp_path), strict=False)
    assert_rows(
        records_df.select("archive", "record_type", col("error").isNull()),
        [("a b/1%.warc.zst", "resource", True), ("a b/1%.warc.zst", None, False)],
    )
    with pytest.raises(Exception, match="at byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_large_archives_split_across_tasks_match_sequential_read(spark, tmp_path):
    stream = io.BytesIO()
    noise = random.Random(0).randbytes(30_000)
    write_archive(stream, [*RECORDS, format_record(HEADERS, noise), *RECORDS])
    valid_frames = b"".join(map(compressed, RECORDS))
    outer_frame = compressed(
        format_record(HEADERS, noise[:9000] + compressed(RECORDS[0]) + noise[9000:])
    )
    assert find_record(io.BytesIO(outer_frame), 1, len(outer_frame))
    archives = {
        "sound.warc.zst": stream.getvalue(),
        "nested.warc.zst": valid_frames + outer_frame + valid_frames,
        "torn.warc.zst": valid_frames + b"junk" + valid_frames,
        "flawed.warc.zst": valid_frames + compressed(b"junk") * 500 + valid_frames[:-5],
        "small.warc.zst": compressed(RECORDS[0]),
    }
    expected = []
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
        for offset, record in read_archive(io.BytesIO(content)):
            expected.append(
                (name, offset, str(record) if isinstance(record, WarcError) else None)
            )
    records_df = read_archives(spark, str(tmp_path), strict=False, split_bytes=8000)
    rows = collect_tuples(
        records_df.select("archive", "offset", "error", spark_partition_id())
    )
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assignments = {
        (offset // 8000, task)
        for name, offset, _, task in rows
        if name == "sound.warc.zst"
    }
    assert (
        len({task for _, task in assignments})
        == len({split for split, _ in assignments})
        > 1
    )


@pytest.mark.parametrize("with_copies", [False, True])
def test_archived_pages_matches_reference_query(spark, tmp_path, with_copies):
    pages = read_sample_rows("pages", *PAGES.columns)
    if with_copies:
        bodies = [pages[0][2], None, "", "é" * 50, "x" * 99] * 3
        pages += [(-n, None, body) for n, body in enumerate(bodies, 1)]
    pq.write_table(make_arrow_table(PAGES, pages), tmp_path / "pages.parquet")
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet'")
    expected = connection.sql(expected_sql("archived_pages")).to_arrow_table()
    assert_same_table(archived_pages(spark, str(tmp_path)).toArrow(), expected)


def test_edge_case_pages_round_trip(spark, mounted_store):
    body, long_body = prose(1), prose(2, 400_000)
    rows = [
        (None, "u", body),
        (7, "a\r\nb é", body),
        (7, "a\r\nb é", body),
        (8, None, long_body),
        (9,),
    ]
    pages_df = with_conflicting_columns(frame(spark, PAGES, rows))
    assert write_archives(pages_df, mounted_store, NOW) == 5
    resolved_df = resolve_revisits(
        read_archives(spark, mounted_store), "payload"
    ).select(
        "record_type",
        "target_uri",
        coalesce("payload", "original.payload").cast("string"),
    )
    encoded_uri = "a%0D%0Ab%20%C3%A9"
    expected = [
        ("revisit", "u", body),
        ("response", encoded_uri, body),
        ("revisit", encoded_uri, body),
    ]
    assert_rows(
        resolved_df,
        expected + [("response", "about:blank", text) for text in (long_body, "")],
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(frame(spark, PAGES, []), str(tmp_path), NOW) == 0
    assert read_archives(spark, str(tmp_path)).count() == 0
