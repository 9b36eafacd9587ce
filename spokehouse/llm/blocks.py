"""Partition texts into bounded-size blocks and provide each with corpus-wide key frequencies."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftleft,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokehouse.llm.arrays import (
    binary_array,
    get_binary_buffers,
    run_start_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
)
from spokehouse.tasks import ship_package

BLOCK_BYTES = 8 << 20
# Limit the fragments a block sends packets to directly, so that each packet holds many keys.
MAX_FAN_OUT = 8192
# Per-row overhead in a task, excluding the text.
_ROW_BYTES = 64
_MIN_BLOCK_BYTES = 256 << 10
_MAX_COUNT = np.iinfo(np.uint16).max

_KEY_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "fragment": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)


def row_bytes() -> Column:
    return octet_length("text") + _ROW_BYTES


def text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(row_bytes())).first()[0] or 0


def block_count(texts: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks needed to stay under ``block_bytes`` with a few per core."""
    total_bytes = text_bytes(texts)
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(total_bytes / block_bytes),
        min(4 * n_cores, total_bytes // _MIN_BLOCK_BYTES),
    )


def group_by_block(texts: DataFrame, n_blocks: int) -> GroupedData:
    """Group by a ``block`` hashed from the row, so assignment is stable across task retries."""
    ship_package(texts.sparkSession)
    block = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    return texts.withColumn("block", block).groupBy("block")


def _keys_to_slots(keys: np.ndarray, n_fragments: int) -> np.ndarray:
    """Replace the high 32 bits of each key with the index of its hash range fragment."""
    return ((keys >> 32) * np.uint64(n_fragments) >> 32 << 32) | (
        keys & np.uint64(0xFFFFFFFF)
    )


@dataclass(frozen=True)
class Frequencies:
    """Corpus-wide counts for the keys of one block, capped at 65,535.

    Keys are truncated for the shuffle, so about one in a thousand collides with another. Counts
    are never underestimated and are consistent across blocks, so a count of 1 guarantees that a
    key is unique.
    """

    n_fragments: int
    slots: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        return _lookup_counts(
            _keys_to_slots(keys, self.n_fragments), self.slots, self.counts
        ).astype(np.int64)


def _lookup_counts(
    query_slots: np.ndarray, slots: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Look up the count of each query slot in the sorted ``slots``, defaulting to 1."""
    if not len(slots):
        return np.ones(len(query_slots), counts.dtype)
    indices = np.minimum(np.searchsorted(slots, query_slots), len(slots) - 1)
    return np.where(slots[indices] == query_slots, counts[indices], 1)


def map_with_frequencies(
    texts: DataFrame,
    key_fn: Callable[[pa.RecordBatch], np.ndarray],
    map_fn: Callable[[pa.RecordBatch, Frequencies], dict],
    schema: pa.Schema,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count the 64-bit keys from ``key_fn``, then call ``map_fn`` with each slice and the counts.

    A corpus has about as many keys as words, too many to join back row by row. Instead, each block
    pre-aggregates its keys and shuffles them as binary packets to fragments of the hash range. Each
    fragment sums the partial counts and returns only the repeated keys. Even a hot key reaches its
    fragment only once per block.

    There are as many fragments as blocks, so packets would be nearly empty for a very large corpus.
    Above ``MAX_FAN_OUT`` blocks, packets are bundled and sent through relays, with the same result.
    """
    n_blocks = block_count(texts, block_bytes)
    bundle_size = math.isqrt(n_blocks) if n_blocks > MAX_FAN_OUT else 1

    def count_block_keys(group_key: tuple, block: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [key_fn(batch) for batch in slice_batches(block.to_batches())]
        )
        slots = np.sort(_keys_to_slots(keys, n_blocks))
        starts = np.flatnonzero(run_start_mask(slots))
        return _pack(
            group_key[0].as_py(),
            slots[starts],
            np.diff(starts, append=len(slots)),
            bundle_size,
        )

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        frequencies = Frequencies(n_blocks, *_sorted_totals(responses, bundle_size))
        results = (
            map_fn(batch, frequencies) for batch in slice_batches(block.to_batches())
        )
        return pa.concat_tables([pa.table(result, schema=schema) for result in results])

    blocks = group_by_block(texts, n_blocks)
    partial_counts = blocks.applyInArrow(
        count_block_keys, from_arrow_schema(_KEY_COUNTS_SCHEMA)
    )
    responses = (
        _aggregate_by_fragment(partial_counts)
        if bundle_size == 1
        else _aggregate_via_relays(partial_counts, bundle_size)
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        map_block, from_arrow_schema(schema)
    )


def _aggregate_by_fragment(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("fragment").applyInArrow(_sum_key_counts, tallies.schema)


def _aggregate_via_relays(tallies: DataFrame, bundle_size: int) -> DataFrame:
    """Run a two-level aggregation over packets that each cover ``bundle_size`` fragments.

    A relay handles one bundle for ``bundle_size`` blocks, so it receives about one block's worth of
    keys. It merges their counts, queries the fragments as a block would, and routes the totals
    back. With n blocks and n fragments, each exchanges packets with at most about sqrt(n) relays.
    """

    def merge_counts(group_key: tuple, packets: pa.Table) -> pa.Table:
        slots, counts, _ = _unpack(packets, bundle_size)
        unique_slots, inverse = np.unique(slots, return_inverse=True)
        return _pack(group_key[0].as_py(), unique_slots, np.bincount(inverse, counts))

    def route_responses(packets: pa.Table, responses: pa.Table) -> pa.Table:
        slots, _, offsets = _unpack(packets, bundle_size)
        return _build_responses(
            packets, slots, _lookup_counts(slots, *_sorted_totals(responses)), offsets
        )

    relay_id = shiftleft(expr(f"block div {bundle_size}"), 32) + col("fragment")
    relays = tallies.withColumn("relay", relay_id).groupBy("relay")
    responses = _aggregate_by_fragment(
        relays.applyInArrow(merge_counts, tallies.schema)
    )
    return relays.cogroup(responses.groupBy("block")).applyInArrow(
        route_responses, tallies.schema
    )


def _key_type(bundle_size: int) -> type:
    """Return the packed key dtype. A single-fragment packet needs only each slot's low 32 bits."""
    return np.uint32 if bundle_size == 1 else np.uint64


def _pack(
    block: int, slots: np.ndarray, counts: np.ndarray, bundle_size: int = 1
) -> pa.Table:
    """Serialize sorted slots and counts into one packet per ``bundle_size`` adjacent fragments."""
    fragments = (slots >> 32).astype(np.int64) // bundle_size
    offsets = np.append(np.flatnonzero(run_start_mask(fragments)), len(slots))
    columns = {
        "block": np.full(len(offsets) - 1, block),
        "fragment": fragments[offsets[:-1]],
        "keys": binary_array(slots.astype(_key_type(bundle_size)), offsets),
        "counts": binary_array(
            np.minimum(counts, _MAX_COUNT).astype(np.uint16), offsets
        ),
    }
    return pa.table(columns, schema=_KEY_COUNTS_SCHEMA)


def _unpack(
    packets: pa.Table, bundle_size: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, _ = get_binary_buffers(packets["keys"].combine_chunks())
    counts, byte_offsets = get_binary_buffers(packets["counts"].combine_chunks())
    return keys.view(_key_type(bundle_size)), counts.view(np.uint16), byte_offsets // 2


def _sorted_totals(
    responses: pa.Table, bundle_size: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit slots and their counts from one block's responses."""
    responses = responses.sort_by("fragment")
    keys, counts, offsets = _unpack(responses, bundle_size)
    if bundle_size == 1:
        keys = (
            responses["fragment"]
            .to_numpy()
            .astype(np.uint64)[offsets_to_row_indices(offsets)]
            << 32
            | keys
        )
    return keys, counts


def _sum_key_counts(tallies: pa.Table) -> pa.Table:
    """Sum one fragment's partial counts and return the totals for each block's keys."""
    keys, counts, offsets = _unpack(tallies)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    starts = np.flatnonzero(run_start_mask(indexed_keys >> 32))
    sums = np.minimum(
        np.add.reduceat(counts[order], starts, dtype=np.int64), _MAX_COUNT
    )
    totals = np.empty_like(counts)
    totals[order] = np.repeat(sums, np.diff(starts, append=len(keys)))
    return _build_responses(tallies, keys, totals, offsets)


def _build_responses(
    packets: pa.Table, keys: np.ndarray, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Replace the packets' counts with ``totals``, keeping only the repeated keys."""
    is_repeated = totals > 1
    offsets = lengths_to_offsets(is_repeated)[offsets]
    columns = {
        "block": packets["block"],
        "fragment": packets["fragment"],
        "keys": binary_array(keys[is_repeated], offsets),
        "counts": binary_array(totals[is_repeated], offsets),
    }
    return pa.table(columns, schema=_KEY_COUNTS_SCHEMA).filter(np.diff(offsets) > 0)
