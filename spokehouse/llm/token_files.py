"""Random-access token id files, bit-packed to the minimum width for the vocabulary.

A folder contains files whose names sort in ``doc_id`` order, and a ``_manifest`` table with each
file's global token offset. File layout (all numbers are little-endian)::

    blocks          token ids of all documents, least significant bit first, each block byte-aligned
    block offsets   int64[n_blocks + 1]: byte offset of each block
    block starts    int64[n_blocks + 1]: token offset of each block
    doc starts      int64[n_docs + 1]: token offset of each document
    doc ids         int64 per non-null doc id; documents with a null id come last
    footer          bit width, counts of blocks, documents and doc ids, and the magic bytes
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
)

from spokehouse.filesystem import Folder
from spokehouse.llm.arrays import (
    binary_array,
    split_by_size,
    lengths_to_offsets,
    slice_batches,
)
from spokehouse.llm.blocks import block_count
from spokehouse.llm.tables import DOCUMENTS, document_id, sanitize_text
from spokehouse.llm.tokens import (
    ID_TYPE,
    default_tokenizer_path,
    encoder_for,
    broadcast_tokenizer,
)
from spokehouse.session import new_work_folder
from spokehouse.sources.snapshot import read_input
from spokehouse.tasks import map_batches

MANIFEST = "_manifest/files"
BLOCK_IDS = 1 << 16
_MAGIC = b"BITIDS01"
_FOOTER = struct.Struct("<4q8s")
_IDS_PER_READ = 1 << 20
# Log2 of the bucket size, in tokens, used to join ranges to files.
_STRETCH_BITS = 22

_MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "first_doc_id": pa.int64(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_PARTS_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "file_start": pa.int64(),
        "ids": pa.binary(),
    }
)


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack each id into ``bit_width`` bits (1 to 32). Eight ids take exactly ``bit_width`` bytes."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"The id {ids.max()} does not fit into {bit_width} bits")
    groups = np.pad(ids, (0, -len(ids) % 8)).astype("<u8").reshape(-1, 8)
    words = np.zeros((len(groups), bit_width // 8 + 1), "<u8")
    for i in range(8):
        word_idx, shift = divmod(i * bit_width, 64)
        words[:, word_idx] |= groups[:, i] << shift
        if shift + bit_width > 64:
            words[:, word_idx + 1] |= groups[:, i] >> (64 - shift)
    return words.view(np.uint8)[:, :bit_width].tobytes()[
        : (len(ids) * bit_width + 7) // 8
    ]


def unpack_bits(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from ``data`` using eight strided reads of unaligned words."""
    n_groups = (count + 7) // 8
    padded = data + bytes(bit_width + 8)
    ids = np.empty((n_groups, 8), ID_TYPE)
    for i in range(8):
        byte_offset, shift = divmod(i * bit_width, 8)
        words = np.ndarray(n_groups, "<u8", padded, byte_offset, strides=bit_width)
        ids[:, i] = (words >> shift) & ((1 << bit_width) - 1)
    return ids.ravel()[:count]


def write_token_file(
    stream: BinaryIO,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    bit_width: int,
) -> dict:
    """Stream batches of (doc ids, token ids, offsets) to a file and return its manifest row."""
    block_bytes = []
    block_lengths = []
    doc_id_chunks = []
    doc_length_chunks = []
    for doc_ids, token_ids, offsets in batches:
        doc_id_chunks.append(doc_ids.drop_null().to_numpy())
        doc_length_chunks.append(np.diff(offsets))
        for start in range(0, len(token_ids), BLOCK_IDS):
            block = token_ids[start : start + BLOCK_IDS]
            block_bytes.append(stream.write(pack_bits(block, bit_width)))
            block_lengths.append(len(block))
    doc_ids = np.concatenate(doc_id_chunks)
    doc_lengths = np.concatenate(doc_length_chunks)
    index = [
        lengths_to_offsets(block_bytes),
        lengths_to_offsets(block_lengths),
        lengths_to_offsets(doc_lengths),
        doc_ids,
    ]
    stream.write(np.concatenate(index).astype("<i8").tobytes())
    stream.write(
        _FOOTER.pack(
            bit_width, len(block_lengths), len(doc_lengths), len(doc_ids), _MAGIC
        )
    )
    first_doc_id = doc_ids[0] if len(doc_ids) else None
    return {
        "first_doc_id": first_doc_id,
        "n_docs": len(doc_lengths),
        "n_tokens": sum(block_lengths),
    }


class TokenFile:
    """Random-access reader for a token file. Reads only the index and the requested blocks."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER.size
        footer = (
            source.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("Not a token file, or one that was cut short")
        self.bits, n_blocks, n_docs, n_doc_ids, _ = _FOOTER.unpack(footer)
        section_ends = np.cumsum([n_blocks + 1, n_blocks + 1, n_docs + 1, n_doc_ids])
        index = np.frombuffer(
            source.read_at(8 * section_ends[-1], footer_offset - 8 * section_ends[-1]),
            "<i8",
        )
        sections = np.split(index, section_ends[:-1])
        self._block_offsets, self._block_starts, self.doc_starts, self._names = sections
        null_doc_ids = pa.nulls(n_docs - n_doc_ids, pa.int64())
        self.doc_ids = pa.concat_arrays([pa.array(self._names), null_doc_ids])

    def __len__(self) -> int:
        return int(self.doc_starts[-1])

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the file-relative range ``[start, end)``."""
        if not 0 <= start < end <= len(self):
            raise IndexError(
                f"The file holds {len(self)} ids, not those from {start} to {end}"
            )
        first_block, last_block = (
            np.searchsorted(self._block_starts, [start, end - 1], "right") - 1
        )
        offsets = (
            self._block_offsets[first_block : last_block + 2]
            - self._block_offsets[first_block]
        )
        data = self._source.read_at(offsets[-1], self._block_offsets[first_block])
        blocks = zip(
            offsets,
            offsets[1:],
            np.diff(self._block_starts[first_block : last_block + 2]),
        )
        token_ids = np.concatenate(
            [unpack_bits(data[a:b], self.bits, count) for a, b, count in blocks]
        )
        return token_ids[start - self._block_starts[first_block] :][: end - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with this ``doc_id``."""
        row = np.searchsorted(self._names, doc_id)
        if row == len(self._names) or self._names[row] != doc_id:
            raise KeyError(doc_id)
        return self.read(*self.doc_starts[row : row + 2])


def write_token_files(
    docs_df: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    text_bytes_per_file: int = 32 << 20,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``location`` must be empty. Null or empty text yields only ``end_id``. Every row is written in
    full; rows sharing a ``doc_id`` are ordered by text, and null ids sort last. Empty input yields
    an empty manifest, and extra columns are ignored. Each range partition writes one file with a
    deterministic name and content, so task retries are idempotent.
    """
    spark = docs_df.sparkSession
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(f"{folder.uri} is not empty")
    folder.create()
    target = folder.for_tasks()
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if (first_slice := next(slices, None)) is None:
            return
        encoder = encoder_for(tokenizer_bc.value)
        file_name = f"{TaskContext.get().partitionId():09d}.ids"
        encoded = (
            (s["doc_id"], *encoder.encode(s["text"], end_id))
            for s in chain([first_slice], slices)
        )
        with target.create(file_name) as stream:
            row = write_token_file(
                stream, encoded, max(encoder.highest_id, end_id).bit_length()
            )
        yield pa.RecordBatch.from_pylist(
            [{"file_name": file_name, **row}], _MANIFEST_SCHEMA
        )

    texts_df = docs_df.select(document_id(), sanitize_text())
    sort_key = asc_nulls_last("doc_id")
    partitioned_df = texts_df.repartitionByRange(
        block_count(texts_df, text_bytes_per_file), sort_key
    )
    files_df = map_batches(
        partitioned_df.sortWithinPartitions(sort_key, "text"),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    # An unpartitioned window is fine here because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file_name")) - col("n_tokens")
    files_df.withColumn("start", start_offset).write.parquet(folder / MANIFEST)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``ids`` (little-endian uint32) and its global ``start`` token offset."""
    folder = Folder(spark, location)
    source = folder.for_tasks()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with source.open(entry["file_name"]) as stream:
                file = TokenFile(stream)
                for rows in split_by_size(np.diff(file.doc_starts), _IDS_PER_READ):
                    starts = file.doc_starts[rows.start : rows.stop + 1]
                    token_ids = binary_array(
                        file.read(starts[0], starts[-1]), starts - starts[0]
                    )
                    span_columns = entry["start"] + starts[:-1], np.diff(starts)
                    yield pa.record_batch(
                        [file.doc_ids[rows], *span_columns, token_ids],
                        schema=_DOCUMENTS_SCHEMA,
                    )

    files_df = spark.read.parquet(folder / MANIFEST).select("file_name", "start")
    n_partitions = min(files_df.count(), 4 * spark.sparkContext.defaultParallelism)
    return map_batches(
        files_df.repartition(max(1, n_partitions)), read_files, _DOCUMENTS_SCHEMA
    )


def _position_bucket(position: Column | str) -> Column:
    return shiftright(position, _STRETCH_BITS)


def _explode_range_buckets(ranges_df: DataFrame, start: str, end: str) -> DataFrame:
    buckets = sequence(_position_bucket(start), _position_bucket(col(end) - 1))
    return ranges_df.withColumn("stretch", explode(buckets))


def read_token_ranges(ranges_df: DataFrame, location: str) -> DataFrame:
    """Read the ``ids`` for each global token range ``[start, end)`` from the files in ``location``.

    Used to draw training samples. Ranges may span documents and files, and only the blocks they
    overlap are read. Ranges are deduplicated, and those that are empty, out of bounds or have a
    null bound are dropped. Extra columns are ignored.
    """
    folder = Folder(ranges_df.sparkSession, location)
    source = folder.for_tasks()

    def read_part(file: TokenFile, part: dict) -> dict:
        start, end = (part[bound] - part["file_start"] for bound in ("start", "end"))
        return part | {"ids": file.read(max(start, 0), min(end, len(file))).tobytes()}

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, group in groupby(batch.to_pylist(), itemgetter("file_name")):
                with source.open(file_name) as stream:
                    file, parts = TokenFile(stream), list(group)
                    sizes = [part["end"] - part["start"] for part in parts]
                    for rows in split_by_size(sizes, _IDS_PER_READ):
                        records = [read_part(file, part) for part in parts[rows]]
                        yield pa.RecordBatch.from_pylist(records, _PARTS_SCHEMA)

    manifest_df = ranges_df.sparkSession.read.parquet(folder / MANIFEST)
    n_tokens = manifest_df.agg(F.sum("n_tokens")).first()[0]
    start = col("start")
    end = col("end")
    files_df = manifest_df.select(
        "file_name",
        start.alias("file_start"),
        (start + col("n_tokens")).alias("file_end"),
    )
    requested_df = ranges_df.select(start.cast("long"), end.cast("long")).distinct()
    requested_df = requested_df.filter(
        (start >= 0) & (start < end) & (end <= lit(n_tokens))
    )
    # To avoid duplicate pairs, match a range to a file only in the bucket where their overlap starts.
    overlap_start = greatest("start", "file_start")
    parts_df = (
        _explode_range_buckets(requested_df, "start", "end")
        .join(_explode_range_buckets(files_df, "file_start", "file_end"), "stretch")
        .filter(
            (overlap_start < least("end", "file_end"))
            & (_position_bucket(overlap_start) == col("stretch"))
        )
        .sort("file_start", "start", "end")
    )
    sorted_parts = sort_array(collect_list(F.struct("file_start", "ids")))["ids"]
    token_ids = aggregate(sorted_parts, lit(b""), lambda acc, x: concat(acc, x))
    return (
        map_batches(parts_df, read_parts, _PARTS_SCHEMA)
        .groupBy("start", "end")
        .agg(token_ids.alias("ids"))
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back and summarize each document."""
    location = new_work_folder(spark, "tokens")
    docs_df = read_input(spark, data_dir, DOCUMENTS)
    write_token_files(docs_df, location, default_tokenizer_path(), end_id=1)
    stored_df = read_token_files(spark, location)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
