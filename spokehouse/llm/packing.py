"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length pieces plus a remainder. Pieces
are assigned in descending length order, each to the open sequence with the least remaining capacity
that fits it. The corpus is packed in independent blocks; compared with global packing, each block
adds at most about one partially filled sequence.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokehouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
)
from spokehouse.llm.blocks import BLOCK_BYTES, group_by_block, text_bytes
from spokehouse.llm.tables import DOCUMENTS, document_id, sanitize_text
from spokehouse.llm.tokens import (
    ID_TYPE,
    default_tokenizer_path,
    encoder_for,
    broadcast_tokenizer,
)
from spokehouse.sources.snapshot import read_input

SEQUENCE_TOKENS = 4096
END_ID = 2

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree.

    Leaf c is set when some sequence has exactly c free slots, and an internal node is set when
    either child is. Every operation is O(log capacity), regardless of the number of sequences.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._on_offer = [False] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def add(self, sequence_id: int, remaining: int) -> None:
        self._with_room.setdefault(remaining, []).append(sequence_id)
        node = self._leaves + remaining
        while node and not self._on_offer[node]:
            self._on_offer[node] = True
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as (sequence id, remaining capacity), or return None."""
        available = self._on_offer
        node = self._leaves + length
        if not available[node]:
            while node > 1 and (node & 1 or not available[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if available[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        sequence_id = self._with_room[remaining].pop()
        available[node] = bool(self._with_room[remaining])
        while node > 1 and not (available[node] or available[node ^ 1]):
            node >>= 1
            available[node] = False
        return sequence_id, remaining


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence id and offset. Length ties keep input order."""
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, remaining = open_sequences.take_tightest(length) or (
            n_sequences,
            capacity,
        )
        n_sequences += sequence_id == n_sequences
        sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, capacity - remaining
        if remaining > length:
            open_sequences.add(sequence_id, remaining - length)
    return sequence_ids, offsets


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.Table:
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_idx = offsets_to_row_indices(piece_offsets)
    starts = (np.arange(len(doc_idx)) - piece_offsets[doc_idx]) * capacity
    doc_tokens = np.diff(offsets)
    lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
    piece_token_ids = binary_array(token_ids, lengths_to_offsets(lengths))
    columns = [
        doc_ids.take(doc_idx),
        starts,
        lengths,
        piece_token_ids,
        doc_tokens[doc_idx],
    ]
    return pa.table(columns, names=_PIECES_SCHEMA.names[: len(columns)])


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int = END_ID,
    capacity: int = SEQUENCE_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per piece with its ``ids``, ``start`` in the document and assigned sequence.

    Every token belongs to exactly one piece, and the pieces of a sequence are contiguous from
    ``offset`` 0. Null or empty text yields only ``end_id``. Duplicate rows and rows with a null
    ``doc_id`` are all packed, with ties broken by ``doc_id`` and text. Empty input yields no pieces,
    and extra columns are ignored. The output is deterministic for a given set of rows; sequence ids
    are unique but may have gaps.
    """
    texts_df = docs_df.select(document_id(), sanitize_text())
    n_blocks = max(1, math.ceil(text_bytes(texts_df) / block_bytes))
    tokenizer_bc = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def pack_block(key: tuple, block: pa.Table) -> pa.Table:
        encoder = encoder_for(tokenizer_bc.value)
        batches = slice_batches(
            block.sort_by([("doc_id", "ascending"), ("text", "ascending")]).to_batches()
        )
        pieces = pa.concat_tables(
            _split_into_pieces(
                batch["doc_id"], *encoder.encode(batch["text"], end_id), capacity
            )
            for batch in batches
        )
        local_sequence_ids, offsets = best_fit_decreasing(
            pieces["length"].to_numpy(), capacity
        )
        sequence_ids = local_sequence_ids * n_blocks + key[0].as_py()
        return pa.table([*pieces.columns, sequence_ids, offsets], schema=_PIECES_SCHEMA)

    return group_by_block(texts_df, n_blocks).applyInArrow(
        pack_block, from_arrow_schema(_PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` and piece ``boundaries``.

    A sequence is padded to ``capacity`` unless its length is a power of two, in which case it can
    be batched as is. Attention masks and position ids reset at the boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    n_tokens = col("n_tokens")
    n_padding = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), n_padding))
    token_ids = aggregate("placed.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("placed"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            col("placed.offset").alias("boundaries"),
            col("placed.doc_id").alias("doc_ids"),
            concat(token_ids, padding).alias("ids"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return each piece's assignment and checksum."""
    pieces_df = pack_documents(
        read_input(spark, data_dir, DOCUMENTS), default_tokenizer_path()
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
