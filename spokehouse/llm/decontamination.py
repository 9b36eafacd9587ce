"""Detect benchmark items in documents by comparing them with sliding windows of the same length.

Each word of a document starts one window per distinct item length. A window can only reach a
similarity of s if it contains that fraction of the item's shingle weight, so indexing a few
shingles per item finds all such windows. These candidates are then verified by weighted Jaccard
similarity on the actual words, with no false negatives.

A window's SimHash fingerprint is the bitwise majority of its shingle hashes, computed in constant
time from prefix sums. If ``radius`` is set, the candidates are instead the windows within that
Hamming distance of an item. Fingerprints are looked up in four 16-bit blocks. Two that differ in
at most ``radius`` bits differ in at most ``radius // 4`` bits in some block, and each item is
indexed under all such variants of its blocks, so no fingerprint within the radius is missed.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, sort_array, struct

from spokehouse.llm.arrays import (
    get_binary_buffers,
    run_start_mask,
    map_slices,
    lengths_to_offsets,
    expand_ranges,
    row_sums,
    slice_batches,
)
from spokehouse.llm.blocks import row_bytes, text_bytes
from spokehouse.llm.tables import BENCHMARK, DOCUMENTS, document_id, sanitize_text
from spokehouse.llm.words import Words, split_normalized_words, shingle_hashes
from spokehouse.operators.ordered import with_running_total
from spokehouse.operators.rows import repartition_scan, union_by_name
from spokehouse.session import checkpoint
from spokehouse.sources.snapshot import read_input
from spokehouse.tasks import map_batches

N_BLOCKS = 4
SHARD_BYTES = 1 << 20
# Number of windows fingerprinted at a time, chosen to keep their sums in the CPU cache.
_TILE_SIZE = 2048
# Selects each block's own bit from the four bitmap bytes looked up for a probe.
_BIT_LANE_MASK = 0x08040201
# Scripts that are written without spaces between their words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_ITEMS_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "text": pa.string(), "n_words": pa.int64()}
)
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "distance": pa.int32(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds. A window matches an item if it reaches ``min_similarity``.

    Setting ``radius`` also limits the Hamming distance between their fingerprints. This misses some
    edited copies, since no similarity below 1 bounds the distance. An item with fewer words than a
    shingle needs at least ``min_item_bytes`` of alphanumeric UTF-8 text, because shorter strings
    often match by chance.
    """

    shingle_words: int = 5
    radius: int | None = None
    min_similarity: float = 0.8
    min_item_bytes: int = 12


def window_fingerprints(hashes: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Compute the SimHash of each sliding window, with one row per window size in ``sizes``.

    Only start positions where every size fits are included. For each bit, a prefix sum adds 1 for
    a one and subtracts 1 for a zero. A window has a majority of ones if that sum is higher at its
    end than at its start.
    """
    fingerprints = np.empty((len(sizes), len(hashes) - max(sizes) + 1), np.uint64)
    for start in range(0, fingerprints.shape[1], _TILE_SIZE):
        tile = fingerprints[:, start : start + _TILE_SIZE]
        sums = _running_bit_sums(hashes[start : start + _TILE_SIZE + max(sizes) - 1])
        for row, size in zip(tile, sizes):
            majority_bits = sums[size : size + len(row)] > sums[: len(row)]
            row[:] = np.packbits(majority_bits, bitorder="little").view(np.uint64)
    return fingerprints


def _running_bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Return per-bit prefix sums, where row i counts ones minus zeros in ``hashes[:i]``.

    Counters are packed into 64-bit integers to sum several bit positions at a time.
    """
    lane_dtype = np.int16 if len(hashes) < 1 << 14 else np.int32
    sums = np.zeros((len(hashes) + 1, 64), lane_dtype)
    sums[1:] = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    ones = np.cumsum(sums.view(np.uint64), axis=0).view(lane_dtype)
    return ones + ones - np.arange(len(sums), dtype=lane_dtype)[:, None]


def simhash(hashes: np.ndarray) -> np.uint64:
    return window_fingerprints(hashes, [len(hashes)])[0, 0]


class HammingIndex:
    """Finds every stored fingerprint within ``radius`` bits of a probe."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(1 << 16, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // N_BLOCKS]
        # Bit b of a bitmap entry is set if any fingerprint is indexed under that value in block b.
        self._tables = []
        self._listed = np.zeros(1 << 16, np.uint8)
        for block_idx, block in enumerate(
            fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T
        ):
            variants = (block[:, None] ^ flip_masks).ravel()
            self._listed[variants] |= 1 << block_idx
            order = np.argsort(variants, kind="stable")
            starts = np.flatnonzero(run_start_mask(variants[order]))
            slots = np.zeros(1 << 16, np.min_scalar_type(len(starts)))
            slots[variants[order[starts]]] = np.arange(1, len(starts) + 1)
            postings = (order // len(flip_masks)).astype(
                np.min_scalar_type(len(fingerprints))
            )
            self._tables.append(
                (slots, np.append(starts, len(order)).astype(np.int32), postings)
            )

    def search(self, probes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (probe index, fingerprint index, distance) per match, possibly with duplicates."""
        blocks = probes.view(np.uint16)
        hit_flags = (
            pc.take(self._listed, blocks, boundscheck=False).to_numpy().view("<u4")
            & _BIT_LANE_MASK
        )
        candidates = np.flatnonzero(hit_flags > 0)
        hit_flags = hit_flags.take(candidates)
        for block_idx, (slots, offsets, postings) in enumerate(self._tables):
            hits = candidates.compress(hit_flags & (0xFF << 8 * block_idx))
            hit_slots = slots.take(blocks.take(N_BLOCKS * hits + block_idx))
            starts = offsets.take(hit_slots - 1)
            ends = offsets.take(hit_slots)
            hits = np.repeat(hits, ends - starts)
            stored_indices = postings.take(expand_ranges(starts, ends - starts))
            distances = np.bitwise_count(
                probes.take(hits) ^ self._fingerprints.take(stored_indices)
            )
            matches = np.flatnonzero(distances <= self._radius)
            yield from zip(
                hits[matches].tolist(),
                stored_indices[matches].tolist(),
                distances[matches].tolist(),
            )


def weighted_shingles(words: list[str], width: int) -> Counter:
    """Weight each shingle occurrence by its character count, so runs of short words count less."""
    weights = Counter()
    for shingle in zip(*(words[offset:] for offset in range(width))):
        weights[shingle] += sum(map(len, shingle))
    return weights


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection)


def _covered_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct positions in the ranges. Both starts and ends must be non-decreasing."""
    starts = np.maximum(starts, np.append(0, ends[:-1]))
    return expand_ranges(starts, ends - starts)


class OverlapIndex:
    """Finds every window that may contain a ``min_overlap`` fraction of an item's shingle weight.

    ``items`` maps each item to its shingle hashes and weights. The index uses prefix filtering:
    each item is indexed under its rarest shingles until the remaining weight falls below the
    threshold, so a window with none of them cannot match.
    """

    def __init__(
        self, items: dict[int, tuple[np.ndarray, np.ndarray]], min_overlap: float
    ):
        self._items = {}
        self._share = min_overlap
        postings = defaultdict(list)
        frequencies = Counter(
            value for hashes, _ in items.values() for value in hashes.tolist()
        )
        for item, (hashes, weights) in items.items():
            order = np.lexsort(
                (-weights, [frequencies[value] for value in hashes.tolist()])
            )
            remaining = np.cumsum(weights[order][::-1])[::-1]
            for value in set(
                hashes[order][remaining / remaining[0] >= min_overlap].tolist()
            ):
                postings[value].append(item)
            order = np.argsort(hashes)
            self._items[item] = hashes[order], weights[order]
        self._listed = pa.array(list(postings), pa.uint64())
        self._owners = list(postings.values())

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (row, item, start, end) per window. A text shorter than the item is one window."""
        for item, hits in self._hits(hashes):
            item_hashes, weights = self._items[item]
            rows = offsets.searchsorted(hits, "right") - 1
            min_starts = np.maximum(hits - len(item_hashes) + 1, offsets[rows])
            max_starts = np.clip(
                offsets[rows + 1] - len(item_hashes), offsets[rows], hits
            )
            starts = _covered_positions(min_starts, max_starts + 1)
            rows = offsets.searchsorted(starts, "right") - 1
            ends = np.minimum(starts + len(item_hashes), offsets[rows + 1])
            positions = _covered_positions(starts, ends)
            slots = item_hashes.searchsorted(hashes[positions]) % len(item_hashes)
            prefix_sums = lengths_to_offsets(
                weights[slots] * (item_hashes[slots] == hashes[positions])
            )
            overlap = (
                prefix_sums[positions.searchsorted(ends)]
                - prefix_sums[positions.searchsorted(starts)]
            )
            for i in np.flatnonzero(overlap / weights.sum() >= self._share):
                yield int(rows[i]), item, int(starts[i]), int(ends[i])

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate item with the sorted positions of its indexed shingles."""
        key_indices = pc.index_in(hashes, self._listed).fill_null(-1).to_numpy()
        hits = np.flatnonzero(key_indices >= 0)
        hits = hits[np.argsort(key_indices[hits])]
        hits_by_item = defaultdict(list)
        for group in np.split(hits, np.flatnonzero(run_start_mask(key_indices[hits])))[
            1:
        ]:
            for item in self._owners[key_indices[group[0]]]:
                hits_by_item[item].append(group)
        for item, groups in hits_by_item.items():
            yield item, np.sort(np.concatenate(groups))


class _WindowSearch:
    """Sliding-window search for tokenized items, backed by lazily built indexes."""

    def __init__(self, words: Words, config: MatchConfig):
        self._words, self._matching = words, config

    @cached_property
    def _by_shingle(self) -> tuple[OverlapIndex, dict[int, np.uint64]]:
        """The shingle index and each item's fingerprint. Built lazily on the executors."""
        words = self._words
        width = self._matching.shingle_words
        items = {}
        hashes, offsets = shingle_hashes(words, width)
        char_offsets = lengths_to_offsets(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        )
        for item in np.flatnonzero(words.counts >= width).tolist():
            sums = char_offsets[words.offsets[item] : words.offsets[item + 1] + 1]
            items[item] = (
                hashes[offsets[item] : offsets[item + 1]],
                sums[width:] - sums[:-width],
            )
        fingerprints = {
            item: simhash(item_hashes) for item, (item_hashes, _) in items.items()
        }
        return OverlapIndex(items, self._matching.min_similarity), fingerprints

    @cached_property
    def _by_size(self) -> dict[int, tuple[np.ndarray, HammingIndex]]:
        """The items and their Hamming index per shingle count. Built lazily on the executors."""
        hashes, offsets = shingle_hashes(self._words, self._matching.shingle_words)
        sizes = self._words.counts - self._matching.shingle_words + 1
        by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            items = np.flatnonzero(sizes == size)
            fingerprints = np.array(
                [simhash(hashes[offsets[item] :][:size]) for item in items]
            )
            by_size[size] = items, HammingIndex(fingerprints, self._matching.radius)
        return by_size

    def best_windows(self, words: Words) -> dict[tuple[int, int], dict]:
        """Return the most similar window for each matching (text index, item index) pair."""
        width = self._matching.shingle_words
        hashes, offsets = shingle_hashes(words, width)
        sizes, best = words.counts - width + 1, {}
        is_exact = self._matching.radius is None
        searches = [self._overlapping] if is_exact else [self._windows, self._wholes]
        candidates = {
            hit for search in searches for hit in search(hashes, offsets, sizes)
        }
        for row, item, distance, first_word in sorted(candidates):
            best_similarity = (
                best[row, item]["similarity"] if (row, item) in best else 0
            )
            if best_similarity == 1:
                continue
            item_words = self._words.spell(*self._words.offsets[item : item + 2])
            start = words.offsets[row] + first_word
            window = words.spell(
                start, min(start + len(item_words), words.offsets[row + 1])
            )
            similarity = weighted_jaccard(
                *(weighted_shingles(w, width) for w in (window, item_words))
            )
            if (
                similarity >= self._matching.min_similarity
                and similarity > best_similarity
            ):
                best[row, item] = {
                    "similarity": similarity,
                    "distance": distance,
                    "first_word": first_word,
                    "n_words": len(window),
                }
        return best

    def _overlapping(
        self, hashes: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> Iterator:
        """Yield (row, item, distance, first word) for windows with enough shingle overlap."""
        index, fingerprints = self._by_shingle
        for row, item, start, end in index.search(hashes, offsets):
            if sizes[row] > 0:
                distance = np.bitwise_count(
                    simhash(hashes[start:end]) ^ fingerprints[item]
                )
                yield row, item, int(distance), int(start - offsets[row])

    def _windows(
        self, hashes: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> Iterator:
        """Yield (row, item, distance, first word) for item-sized windows within the radius."""
        if not self._by_size:
            return
        lengths = list(self._by_size)
        # Chunking bounds both the fingerprints across all lengths and the index hits per length.
        pad_size = max(lengths) - 1
        chunk_size = _TILE_SIZE * min(32, max(1, 1024 // len(lengths)))
        padded = np.pad(hashes, (0, pad_size))
        for start in range(0, len(hashes), chunk_size):
            fingerprints = window_fingerprints(
                padded[start : start + chunk_size + pad_size], lengths
            )
            for probes, (size, (items, index)) in zip(
                fingerprints, self._by_size.items()
            ):
                for probe_idx, stored_idx, distance in index.search(probes):
                    row = int(offsets.searchsorted(start + probe_idx, "right")) - 1
                    first_word = int(start + probe_idx - offsets[row])
                    if first_word + size <= sizes[row]:
                        yield row, int(items[stored_idx]), distance, first_word

    def _wholes(
        self, hashes: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> Iterator:
        """Yield candidates for texts shorter than an item, using the full text as the window."""
        short_rows = np.flatnonzero(
            (sizes > 0) & (sizes < max(self._by_size, default=0))
        )
        text_hashes = (hashes[offsets[row] : offsets[row + 1]] for row in short_rows)
        fingerprints = np.fromiter(map(simhash, text_hashes), np.uint64)
        for size, (items, index) in self._by_size.items():
            for probe_idx, stored_idx, distance in index.search(fingerprints):
                if sizes[short_rows[probe_idx]] < size:
                    yield int(short_rows[probe_idx]), int(
                        items[stored_idx]
                    ), distance, 0


def _split_into_characters(words: Words) -> Words:
    """Retokenize the texts with one token per letter or digit."""
    code_points = np.frombuffer(
        str(get_binary_buffers(words.vocabulary)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    encoded = pc.dictionary_encode(code_points)
    alphabet = pa.array(map(chr, encoded.dictionary.to_pylist()), pa.string())
    offsets = lengths_to_offsets(pc.utf8_length(words.vocabulary).to_numpy())
    return Words(alphabet, *words.expand(encoded.indices.to_numpy(), offsets))


class BenchmarkIndex:
    """Search index over the items in one benchmark shard.

    Items with fewer words than a shingle are compared by character shingles. So are items in
    scripts without spaces, since no word boundary separates a copy from the surrounding text.
    """

    def __init__(self, items: pa.Table, config: MatchConfig):
        self.item_ids = items["item_id"].to_pylist()
        texts = items["text"].combine_chunks()
        words = split_normalized_words(texts)
        item_bytes = row_sums(
            pc.binary_length(words.vocabulary).to_numpy()[words.codes], words.offsets
        )
        is_unspaced = pc.match_substring_regex(
            texts, _UNSPACED_SCRIPT_PATTERN
        ).to_numpy(zero_copy_only=False)
        needs_char_shingles = is_unspaced | (words.counts < config.shingle_words)
        self._spelled = np.flatnonzero(
            needs_char_shingles & (item_bytes >= config.min_item_bytes)
        )
        self._by_words = _WindowSearch(words, config)
        self._by_letters = _WindowSearch(
            _split_into_characters(split_normalized_words(texts.take(self._spelled))),
            config,
        )

    def matches(self, texts: pa.Array) -> list[dict]:
        """Return the most similar window for each ``row`` of texts and each item found in it."""
        words = split_normalized_words(texts)
        best = self._by_words.best_windows(words)
        for key, window in self._letter_windows(words):
            if key not in best or window["similarity"] > best[key]["similarity"]:
                best[key] = window
        return [
            {"row": row, "item_id": self.item_ids[item], **best[row, item]}
            for row, item in best
        ]

    def _letter_windows(self, words: Words) -> Iterator[tuple[tuple[int, int], dict]]:
        """Yield the best character-level windows, converted to the word spans they overlap."""
        if not len(self._spelled):
            return
        chars = _split_into_characters(words)
        word_starts = lengths_to_offsets(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        )
        for (row, item), window in self._by_letters.best_windows(chars).items():
            start = chars.offsets[row] + window["first_word"]
            first, last = (
                word_starts.searchsorted(
                    [start, start + window["n_words"] - 1], "right"
                )
                - 1
            )
            window.update(
                first_word=int(first - words.offsets[row]),
                n_words=int(last - first + 1),
            )
            yield (row, int(self._spelled[item])), window


def shards_by_length(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in shards of about ``shard_bytes``, from shortest to longest.

    A radius search fingerprints the corpus once per item length in its shard. Grouping equal
    lengths cuts the total to about one pass per length, rather than one per length and shard.
    """
    items = benchmark.select(col("item_id").cast("long"), sanitize_text()).distinct()
    if text_bytes(items) <= shard_bytes:
        yield items.toArrow()
        return

    def count_words(batch: pa.RecordBatch) -> dict:
        return dict(
            zip(
                _ITEMS_SCHEMA.names,
                [*batch.columns, split_normalized_words(batch["text"]).counts],
            )
        )

    sized_items = map_slices(items, count_words, _ITEMS_SCHEMA).withColumn(
        "size", row_bytes()
    )
    items_with_totals = with_running_total(
        sized_items, [], ["n_words", "item_id", "text"], "size"
    )
    shard_col = expr(f"(running_total - size) div {int(shard_bytes)}").alias("shard")
    sharded_items = checkpoint(items_with_totals.select("item_id", "text", shard_col))
    for shard_id in sharded_items.agg(sort_array(collect_set("shard"))).first()[0]:
        yield sharded_items.filter(col("shard") == shard_id).drop("shard").toArrow()


def _broadcast_shards(
    benchmark: DataFrame, config: MatchConfig, shard_bytes: int
) -> list[Broadcast]:
    """Build and broadcast a separate index for each benchmark shard."""
    sc = benchmark.sparkSession.sparkContext
    shards = shards_by_length(benchmark, shard_bytes)
    return [sc.broadcast(BenchmarkIndex(shard, config)) for shard in shards]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item found in it, with the best matching window.

    Matching ignores case and punctuation, and ``first_word`` is a zero-based word offset. Ties are
    broken by Hamming distance, then by position. Every window of every text is searched, in one
    scan per benchmark shard and without a shuffle. Items with fewer words than a shingle are
    compared by character, and never match if they also have fewer characters than a shingle or
    are smaller than ``min_item_bytes``. Null texts and items never match. Duplicate documents and
    null ids are each reported, while benchmark rows are deduplicated. Either table may be empty,
    and other columns are ignored.
    """
    texts = docs.select(document_id(), sanitize_text())

    def find_shard_matches(shard: Broadcast) -> DataFrame:
        def search_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                doc_ids, matches = batch["doc_id"], shard.value.matches(batch["text"])
                rows = [
                    {"doc_id": doc_ids[match["row"]].as_py(), **match}
                    for match in matches
                ]
                yield pa.RecordBatch.from_pylist(rows, _MATCHES_SCHEMA)

        return map_batches(texts, search_windows, _MATCHES_SCHEMA)

    return union_by_name(
        *map(find_shard_matches, _broadcast_shards(benchmark, config, shard_bytes))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would match, leaving the rest unchanged."""

    def drop_shard_matches(shard: Broadcast, df: DataFrame) -> DataFrame:
        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                contaminated_rows = [
                    match["row"] for match in shard.value.matches(batch["text"])
                ]
                yield batch.select(["doc"]).filter(
                    ~np.isin(np.arange(len(batch)), contaminated_rows)
                )

        wrapped = df.select(struct("*").alias("doc"), sanitize_text())
        return map_batches(
            wrapped, filter_batches, wrapped.select("doc").schema
        ).select("doc.*")

    *earlier_shards, last_shard = _broadcast_shards(benchmark, config, shard_bytes)
    for shard in earlier_shards:
        # Checkpoint between shards; a single stage would hold them all in executor memory at once.
        docs = checkpoint(drop_shard_matches(shard, docs))
    return drop_shard_matches(last_shard, docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the location of each match."""
    docs = repartition_scan(read_input(spark, data_dir, DOCUMENTS))
    return find_contamination(docs, read_input(spark, data_dir, BENCHMARK))
