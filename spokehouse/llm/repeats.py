"""Exact substring deduplication using sharded run-length indexes.

An index of the full corpus does not fit on one machine, so the corpus is partitioned to co-locate
identical substrings. Each window of ``min_bytes`` gets a content-defined anchor (a minimizer): the
minimum hash of its shorter substrings. Adjacent windows usually share an anchor and are shuffled as
one piece. Pieces with a unique anchor cannot contain duplicates and are filtered out before the
shuffle. The rest are sharded by anchor, and a run-length Burrows-Wheeler index per shard streams
their matching statistics and marks long matches. Hashes are only used for partitioning; removal is
based on exact byte comparison.

Only the first occurrence of identical pieces is indexed, since later ones match it in full. Hot
anchors that are still too frequent for one shard are split to handle skew: each window of their
distinct pieces is re-anchored by the hash of the entire window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    lit,
    pmod,
    sha2,
    size,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from spokehouse.llm.arrays import (
    binary_array,
    get_binary_buffers,
    run_start_mask,
    factorize,
    list_array,
    map_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
    expand_ranges,
    mix_hash64,
)
from spokehouse.llm.blocks import (
    BLOCK_BYTES,
    Frequencies,
    block_count,
    map_with_frequencies,
)
from spokehouse.llm.run_index import RunLengthIndex
from spokehouse.llm.tables import DOCUMENTS, document_id, text_variant, join_results
from spokehouse.operators.rows import union_by_name
from spokehouse.session import checkpoint, checkpoint_and_measure, scratch_folder
from spokehouse.sources.snapshot import read_input

_DOCUMENT_FIELDS = {"doc_id": pa.int64(), "variant": pa.int64()}
_POSITION_COLUMNS = [*_DOCUMENT_FIELDS, "start"]
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_SPANS_SCHEMA = pa.schema({**_DOCUMENT_FIELDS, **_SPAN_FIELDS})
_CONTENT_FIELDS = {"anchor": pa.int64(), "text": pa.binary(), "recurs": pa.bool_()}
_PIECES_SCHEMA = pa.schema(
    {
        **_DOCUMENT_FIELDS,
        **_SPAN_FIELDS,
        **_CONTENT_FIELDS,
        "crowded": pa.bool_(),
        "copied": pa.bool_(),
    }
)
# Number of windows anchored per tile, sized to keep their hashes in the CPU cache.
_TILE_SIZE = 1 << 15


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Deduplication settings. Only ``min_bytes`` affects the result; the rest tune partitioning."""

    min_bytes: int = 100
    anchor_bytes: int = 32
    max_pieces_per_anchor: int = 2_000
    shard_bytes: int = 1 << 20
    block_bytes: int = BLOCK_BYTES


class Pieces(NamedTuple):
    """Byte ranges in a text batch. A piece can self-match only if its anchor ``recurs`` in it."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def _window_anchors(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum substring hash and whether its first substring has that hash."""
    n_hashed = min(anchor_bytes, 8)
    words = np.ndarray(len(data) - n_hashed + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = mix_hash64(words << (64 - 8 * n_hashed))
    while step := min(n_hashed, anchor_bytes - n_hashed):
        hashes = mix_hash64(hashes[:-step]) + hashes[step:]
        n_hashed = n_hashed + step
    min_hashes, n_compared = hashes, 1
    while step := min(n_compared, window_bytes - anchor_bytes + 1 - n_compared):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_compared = n_compared + step
    return min_hashes, min_hashes == hashes[: len(min_hashes)]


def anchored_pieces(texts: pa.Array, window_bytes: int, anchor_bytes: int) -> Pieces:
    """Split texts into pieces by anchor, so that each window belongs to exactly one piece."""
    data, offsets = get_binary_buffers(texts)
    padded = np.pad(data, (0, window_bytes))
    tiles = (
        padded[i : i + _TILE_SIZE + window_bytes - 1]
        for i in range(0, len(data) + 1, _TILE_SIZE)
    )
    anchors, anchor_at_start = map(
        np.concatenate,
        zip(*(_window_anchors(t, window_bytes, anchor_bytes) for t in tiles)),
    )
    window_ends = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    is_boundary = run_start_mask(anchors)
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    # Periodic text has the same anchor throughout, so split it further to bound the piece length.
    n_parts = -(-np.diff(boundaries) // window_bytes)
    starts = np.repeat(boundaries[:-1], n_parts) + window_bytes * expand_ranges(
        np.zeros_like(n_parts), n_parts
    )
    lengths = np.diff(starts, append=len(data)) + window_bytes - 1
    recurs = np.logical_or.reduceat(anchor_at_start[:-1] & ~is_boundary[1:], starts)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < window_ends[rows]
    pieces = rows, starts - offsets[rows], lengths, mix_hash64(anchors[starts]), recurs
    return Pieces(*(values[in_bounds] for values in pieces))


def _sort_and_deduplicate(
    pieces: pa.Table | pa.RecordBatch,
) -> pa.Table | pa.RecordBatch:
    """Sort by corpus position and drop duplicate positions caused by duplicate input rows."""
    pieces = pieces.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    keys = [
        pieces["doc_id"].is_null(),
        *(pieces[name].fill_null(0) for name in _POSITION_COLUMNS),
    ]
    return pieces.filter(
        np.any([run_start_mask(np.asarray(key)) for key in keys], axis=0)
    )


def _is_duplicate_text(texts: pa.Array) -> np.ndarray:
    return ~run_start_mask(np.maximum.accumulate(factorize(texts)))


def _build_piece_columns(
    batch: pa.RecordBatch, pieces: Pieces, is_skewed: np.ndarray
) -> dict:
    """Build the piece columns for a batch of texts sorted in corpus order.

    Duplicates of an earlier piece in the batch are flagged as ``copied`` and skip the shuffle by
    anchor. Overlapping duplicates are merged into one row that extends to the last one's ``end``.
    """
    rows = pieces.rows
    starts = pieces.starts
    ends = pieces.starts + pieces.lengths
    texts = batch["text"].to_pylist()
    spans = np.stack([rows, starts, ends], axis=1).tolist()
    contents = pa.array(
        [texts[row][start:end] for row, start, end in spans], pa.binary()
    )
    is_duplicate = _is_duplicate_text(contents)
    extends_previous = np.zeros(len(rows), bool)
    extends_previous[1:] = (
        is_duplicate[1:]
        & is_duplicate[:-1]
        & (rows[1:] == rows[:-1])
        & (starts[1:] <= ends[:-1])
    )
    output_idx = np.flatnonzero(~extends_previous)
    base_offsets = batch["start"].to_numpy()[rows[output_idx]]
    return {name: batch[name].take(rows[output_idx]) for name in _DOCUMENT_FIELDS} | {
        "start": base_offsets + starts[output_idx],
        "end": base_offsets + np.maximum.reduceat(ends, output_idx),
        "anchor": pieces.anchors[output_idx].view(np.int64),
        "text": contents.take(output_idx),
        "recurs": pieces.recurs[output_idx],
        "crowded": (is_skewed & ~is_duplicate)[output_idx],
        "copied": is_duplicate[output_idx],
    }


def _shared_pieces(
    texts_df: DataFrame, anchor_bytes: int, config: RepeatSearchConfig
) -> DataFrame:
    """Return the pieces of ``texts_df`` whose anchor is not unique."""

    def extract_anchors(batch: pa.RecordBatch) -> np.ndarray:
        return anchored_pieces(batch["text"], config.min_bytes, anchor_bytes).anchors

    def extract_candidates(batch: pa.RecordBatch, frequencies: Frequencies) -> dict:
        batch = _sort_and_deduplicate(batch)
        pieces = anchored_pieces(batch["text"], config.min_bytes, anchor_bytes)
        counts = frequencies.of(pieces.anchors)
        is_shared = pieces.recurs | (counts > 1)
        is_skewed = counts[is_shared] > config.max_pieces_per_anchor
        return _build_piece_columns(
            batch, Pieces(*(values[is_shared] for values in pieces)), is_skewed
        )

    # Use smaller blocks when each window is its own piece, as the output is many times the input.
    block_bytes = config.block_bytes // (1 if anchor_bytes < config.min_bytes else 16)
    return map_with_frequencies(
        texts_df,
        extract_anchors,
        extract_candidates,
        _PIECES_SCHEMA,
        max(1, block_bytes),
    )


def _deduplicate_pieces(
    pieces_df: DataFrame, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct piece, and the spans of its duplicates."""
    position = struct(col("doc_id").isNull().alias("unnamed"), *_POSITION_COLUMNS)
    earliest_df = checkpoint(
        pieces_df.groupBy(*_CONTENT_FIELDS).agg(F.min(position).alias("at")),
        scratch_dir,
    )
    duplicates_df = pieces_df.join(
        earliest_df.select("at"), position == col("at"), "left_anti"
    )
    return (
        earliest_df.select(
            *(f"at.{name}" for name in _POSITION_COLUMNS), *_CONTENT_FIELDS
        ),
        checkpoint(duplicates_df.select(_SPANS_SCHEMA.names), scratch_dir),
    )


def _find_long_matches(pieces: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of windows that also occur earlier. ``pieces`` must be in corpus order."""
    if not len(pieces):
        return _SPANS_SCHEMA.empty_table()
    index = RunLengthIndex(*get_binary_buffers(pieces["text"].combine_chunks()))
    positions = index.later_occurrences(min_bytes)
    run_starts = np.flatnonzero(run_start_mask(positions - np.arange(len(positions))))
    rows = np.searchsorted(index.string_starts, positions[run_starts], "right") - 1
    starts = (
        pieces["start"].to_numpy()[rows]
        + positions[run_starts]
        - index.string_starts[rows]
    )
    ends = starts + np.diff(run_starts, append=len(positions)) + min_bytes - 1
    doc_columns = (pieces[name].take(rows) for name in _DOCUMENT_FIELDS)
    return pa.table([*doc_columns, starts, ends], schema=_SPANS_SCHEMA)


def _mark_long_matches(pieces_df: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Shard pieces by anchor, index each shard and return the spans of duplicate windows."""

    def index_shard(shard: pa.Table) -> pa.Table:
        # Index only the first occurrence of each piece; later occurrences are duplicates in full.
        shard = _sort_and_deduplicate(shard)
        is_duplicate = _is_duplicate_text(shard["text"].combine_chunks())
        distinct = shard.filter(~is_duplicate)
        duplicates = shard.filter(is_duplicate)
        ends = pc.add(duplicates["start"], pc.binary_length(duplicates["text"]))
        duplicate_spans = pa.table(
            [*duplicates.select(_POSITION_COLUMNS).columns, ends], schema=_SPANS_SCHEMA
        )
        anchors = factorize(distinct["anchor"].to_numpy())
        can_match = (np.bincount(anchors)[anchors] > 1) | distinct["recurs"].to_numpy()
        matched_spans = _find_long_matches(distinct.filter(can_match), config.min_bytes)
        return pa.concat_tables([matched_spans, duplicate_spans])

    shard_key = pmod("anchor", lit(block_count(pieces_df, config.shard_bytes))).alias(
        "shard"
    )
    shards = pieces_df.select(*_POSITION_COLUMNS, *_CONTENT_FIELDS, shard_key).groupBy(
        "shard"
    )
    return shards.applyInArrow(index_shard, from_arrow_schema(_SPANS_SCHEMA))


def _raw_bytes(col_name: str) -> Column:
    return coalesce(col_name, lit("")).cast("binary").alias("text")


def _find_repeated_spans(docs_df: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any. Spans may overlap."""
    texts_df = docs_df.select(
        document_id(), text_variant(), lit(0).alias("start"), _raw_bytes("text")
    )
    candidate_dfs, span_dfs = [], []
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        for anchor_bytes in (
            min(config.anchor_bytes, config.min_bytes),
            config.min_bytes,
        ):
            pieces_df, n_skewed = checkpoint_and_measure(
                _shared_pieces(texts_df, anchor_bytes, config),
                count_if("crowded"),
                scratch_dir,
            )
            span_dfs.append(pieces_df.where("copied").select(_SPANS_SCHEMA.names))
            candidate_dfs.append(pieces_df.where(~col("copied") & ~col("crowded")))
            if not n_skewed:
                break
            texts_df, duplicates_df = _deduplicate_pieces(
                pieces_df.where("crowded"), scratch_dir
            )
            span_dfs.append(duplicates_df)
        else:
            candidate_dfs.append(texts_df)
        span_dfs.append(_mark_long_matches(union_by_name(*candidate_dfs), config))
        spans_agg = collect_list(struct(*_SPAN_FIELDS)).alias("spans")
        return checkpoint(
            union_by_name(*span_dfs).groupBy(*_DOCUMENT_FIELDS).agg(spans_agg)
        )


def _remove_spans(batch: pa.RecordBatch, whole_characters: bool) -> dict:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    data, offsets = get_binary_buffers(batch["text"])
    spans = batch["spans"].flatten()
    base_offsets = np.repeat(
        offsets[:-1], pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    )
    coverage = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage, base_offsets + spans.field("start").to_numpy(), np.int32(1))
    np.add.at(coverage, base_offsets + spans.field("end").to_numpy(), np.int32(-1))
    is_removed = np.cumsum(coverage, out=coverage)[:-1] > 0
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    if whole_characters:
        continuation_idx = np.flatnonzero((data >> 6 == 2) & ~is_text_start[:-1])
        for _ in range(3):
            split_char_idx = continuation_idx[
                is_removed[continuation_idx] != is_removed[continuation_idx - 1]
            ]
            is_removed[split_char_idx] = is_removed[split_char_idx - 1] = False
    edges = np.flatnonzero(np.append(run_start_mask(is_removed), True) | is_text_start)
    starts = edges[:-1][is_removed[edges[:-1]]]
    ends = edges[1:][is_removed[edges[:-1]]]
    span_offsets = np.searchsorted(starts, offsets)
    n_removed_before = lengths_to_offsets(ends - starts)[span_offsets]
    base_offsets = offsets[offsets_to_row_indices(span_offsets)]
    bounds = [pa.array(bound - base_offsets, pa.int32()) for bound in (starts, ends)]
    return {
        "doc": batch["doc"],
        "n_bytes": np.diff(offsets),
        "spans": list_array(
            pa.StructArray.from_arrays(bounds, list(_SPAN_FIELDS)), span_offsets
        ),
        "kept": binary_array(data[~is_removed], offsets - n_removed_before),
    }


def _remove_repeated_spans(
    docs_df: DataFrame, config: RepeatSearchConfig, whole_characters: bool
) -> DataFrame:
    """Return each ``doc`` struct with its text cleared, plus ``n_bytes``, ``spans`` and ``kept``."""
    joined_df = join_results(docs_df, _find_repeated_spans(docs_df, config), "left")
    doc_without_text = (
        col("doc").withField("text", substring("doc.text", 1, 0)).alias("doc")
    )
    input_df = joined_df.select(doc_without_text, _raw_bytes("doc.text"), "found.spans")
    schema = pa.schema(
        {
            "doc": to_arrow_type(input_df.schema["doc"].dataType),
            "n_bytes": pa.int64(),
            "spans": pa.list_(pa.struct(_SPAN_FIELDS)),
            "kept": pa.binary(),
        }
    )
    return map_slices(
        input_df, lambda batch: _remove_spans(batch, whole_characters), schema
    )


def deduplicate_substrings(
    docs_df: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Deduplicate ``text``, returning ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a window of ``min_bytes`` that also starts earlier, in a smaller
    ``doc_id`` or in the same text. Occurrences may overlap but never cross documents. Spans are
    maximal, and ``end`` is exclusive. Null text is treated as empty. Null ids sort last, and texts
    sharing an id are ordered by hash. Duplicate rows count as one document and each get the same
    result. Texts are never truncated, empty input yields no rows, and extra columns are ignored.
    """
    deduped_df = _remove_repeated_spans(
        docs_df.select(document_id(), "text"), config, whole_characters=False
    )
    return deduped_df.select("doc.doc_id", "n_bytes", "spans", "kept")


def drop_repeats(
    docs_df: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans found by ``deduplicate_substrings`` from each row's ``text``.

    Characters only partially covered by a span are kept, so texts remain valid UTF-8. Rows reduced
    to whitespace are dropped. Null text stays null, and other columns are unchanged.
    """
    text = col("kept").cast("string")
    should_keep = (size("spans") == 0) | text.rlike(r"\S")
    deduped_df = _remove_repeated_spans(docs_df, config, whole_characters=True).where(
        should_keep
    )
    doc = col("doc").withField("text", when(col("doc.text").isNotNull(), text))
    return deduped_df.select(doc.alias("doc")).select("doc.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and return per-document statistics."""
    return deduplicate_substrings(read_input(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
