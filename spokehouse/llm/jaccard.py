"""Exact Jaccard similarity self-join of documents on word shingles, using vertical partitioning.

1. Compute each shingle's document frequency. Shingles unique to one document cannot contribute to
   an overlap, so they count towards the set size and are then dropped. Identical sets are
   deduplicated into one node.
2. Generate candidates by prefix filtering. With shingles sorted by ascending frequency, similar
   sets must share a prefix shingle. Sets are grouped by each of their prefix shingles, and
   candidate pairs come from within a group.
3. Range-partition the hash space into fragments and split each set into one segment per fragment.
   A candidate pair's overlap is computed per fragment and then summed.
4. Build connected components from the matching pairs (edges). To avoid expanding a group into all
   its pairs, members are first compared with the group's most typical member. After that, only
   members not yet connected are compared, in rounds of increasing size. A pair is skipped only if
   it cannot match or is already connected, so the components equal those of the full graph.

Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from spokehouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from spokehouse.llm.blocks import BLOCK_BYTES, Frequencies, map_with_frequencies
from spokehouse.llm.components import LOOKUP_BYTES, connected_components
from spokehouse.llm.tables import (
    DOCUMENTS,
    document_id,
    sanitize_text,
    text_variant,
    join_results,
)
from spokehouse.llm.words import shingle_hashes, split_words
from spokehouse.operators.dedup import keep_latest_per_key
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import all_not_null, union_by_name
from spokehouse.session import checkpoint, checkpoint_and_measure, scratch_folder
from spokehouse.sources.snapshot import read_input

PROBE_GROWTH = 32

_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "n_shared": pa.int64(),
        "typicality": pa.float64(),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Sets match if their Jaccard similarity is at least ``min_percent`` (1-100)."""

    shingle_words: int = 5
    min_percent: int = 80
    fragment_bits: int = 3
    block_bytes: int = BLOCK_BYTES


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and row offsets, ignoring ASCII case."""
    hashes, offsets = shingle_hashes(split_words(pc.ascii_lower(texts)), shingle_size)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes) | run_start_mask(
        offsets_to_row_indices(offsets)
    )
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _describe_sets(
    part: pa.RecordBatch, frequencies: Frequencies, join: JaccardJoin
) -> dict:
    """Compute per-set join metadata. Sets with too few shared shingles to match get only a size."""
    hashes, offsets = shingle_sets(part["text"], join.shingle_words)
    counts = frequencies.of(hashes)
    sizes = np.diff(offsets)
    n_shared = row_sums(counts > 1, offsets)
    min_overlap = -(-sizes * join.min_percent // 100)
    keys, shared, prefixes, typicality = ([None] * len(part) for _ in range(4))
    for row in np.flatnonzero((n_shared >= min_overlap) & (sizes > 0)):
        row_slice = slice(offsets[row], offsets[row + 1])
        shingles = hashes[row_slice].view(np.int64)
        doc_freqs = counts[row_slice]
        keys[row], shared[row] = xxh3_128_digest(shingles), shingles[doc_freqs > 1]
        rarest_first = np.argsort(doc_freqs[doc_freqs > 1], kind="stable")
        prefixes[row] = shared[row][
            rarest_first[: n_shared[row] - min_overlap[row] + 1]
        ]
        typicality[row] = 1 / np.mean(1 / doc_freqs)
    columns = (
        part["doc_id"],
        part["variant"],
        sizes,
        keys,
        shared,
        prefixes,
        n_shared,
        typicality,
    )
    return dict(zip(_SETS_SCHEMA.names, columns))


def _split_into_segments(nodes: DataFrame, fragment_bits: int) -> DataFrame:
    """Return one row per set and hash range fragment, with the set's shingles in that fragment."""
    fragment = explode(sequence(lit(0), lit((1 << fragment_bits) - 1))).alias(
        "fragment"
    )

    def is_in_fragment(shingle: Column) -> Column:
        leading_bits = shiftrightunsigned(
            shiftrightunsigned(shingle, 1), 63 - fragment_bits
        )
        return leading_bits == col("fragment")

    exploded = nodes.select("node", "shared", fragment)
    return exploded.select(
        "node", "fragment", F.filter("shared", is_in_fragment).alias("segment")
    )


def _build_prefix_groups(nodes: DataFrame) -> DataFrame:
    """Build an inverted index with one row per prefix ``shingle`` and member set ``a``."""
    n_remaining = (col("n_shared") - col("position")).alias("rest")
    return nodes.select("*", posexplode("prefix").alias("position", "shingle")).select(
        "shingle", struct("typicality", "node", "n_shingles", n_remaining).alias("a")
    )


def _meets_threshold(overlap: Column, total_size: Column, min_percent: int) -> Column:
    """Check whether two sets whose sizes sum to ``total_size`` meet the Jaccard threshold."""
    return 100 * overlap >= min_percent * (total_size - overlap)


def _links_among(
    meetings: DataFrame, segments: DataFrame, min_percent: int
) -> DataFrame:
    """Return the candidate pairs (``a``, ``b``) in ``meetings`` that meet the Jaccard threshold.

    A member's ``rest`` is its number of shingles from the group's shingle onwards. At the first
    shingle two sets share, the smaller ``rest`` is an upper bound on their overlap. This positional
    filter prunes most pairs before the exact overlap is computed.
    """
    max_overlap = least("a.rest", "b.rest")
    total_size = col("sizes")
    candidate_pairs = (
        meetings.withColumn("sizes", col("a.n_shingles") + col("b.n_shingles"))
        .filter(
            (col("a.node") != col("b.node"))
            & _meets_threshold(max_overlap, total_size, min_percent)
        )
        .select(
            least("a.node", "b.node").alias("low"),
            greatest("a.node", "b.node").alias("high"),
            "sizes",
        )
        .distinct()
    )
    partial_overlap = size(array_intersect("low_segment", "high_segment"))
    similarity = col("overlap") / (total_size - col("overlap"))
    return (
        candidate_pairs.join(segments.toDF("low", "fragment", "low_segment"), "low")
        .join(segments.toDF("high", "fragment", "high_segment"), ["high", "fragment"])
        .groupBy("low", "high", "sizes")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(_meets_threshold(col("overlap"), total_size, min_percent))
        .select("low", "high", similarity.alias("similarity"))
    )


def _filter_unresolved_groups(
    members: DataFrame, labels: DataFrame, min_percent: int
) -> DataFrame:
    """Return members of groups that may still merge components, flagging ``n_due`` as ``due``.

    Any edge that merges components has an endpoint outside the group's largest component. It also
    has an endpoint, the smaller set, whose ``rest`` is enough to match a set of its own size.
    Probing all members of either category resolves the group, so the smaller category is flagged.
    This needs very few probes for large groups of near-duplicates or of documents that share only
    a template.
    """
    could_be_smaller = _meets_threshold(
        col("a.rest"), 2 * col("a.n_shingles"), min_percent
    )
    labelled = members.join(labels, col("a.node") == col("node"), "left").select(
        "shingle", "a", coalesce("component", "a.node").alias("component")
    )
    groups = (
        labelled.groupBy("shingle", "component")
        .agg(count("*").alias("size"), count_if(could_be_smaller).alias("n_smaller"))
        .groupBy("shingle")
        .agg(
            F.max(struct("size", "component"))["component"].alias("largest"),
            (F.sum("size") - F.max("size")).alias("n_outside"),
            F.sum("n_smaller").alias("n_smaller"),
        )
        .withColumn("n_due", least("n_outside", "n_smaller"))
        .filter(col("n_due") > 0)
    )
    is_outside_largest = col("component") != col("largest")
    is_pending = when(col("n_due") == col("n_outside"), is_outside_largest).otherwise(
        could_be_smaller
    )
    joined = labelled.join(groups.hint("rebalance"), "shingle")
    return joined.select(*labelled.columns, "n_due", is_pending.alias("due"))


def _label_nodes(nodes: DataFrame, join: JaccardJoin, scratch: str) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a lower id."""
    segments = checkpoint(_split_into_segments(nodes, join.fragment_bits), scratch)
    members = _build_prefix_groups(nodes)
    pivots = members.groupBy("shingle").agg(
        F.max("a").alias("b"), count("*").alias("n_members")
    )
    pivot_pairs = members.join(
        pivots.filter(col("n_members") > 1).hint("rebalance"), "shingle"
    )
    labels = connected_components(
        _links_among(pivot_pairs, segments, join.min_percent), scratch
    )

    n_probes = PROBE_GROWTH
    while True:
        members, max_pending = checkpoint_and_measure(
            _filter_unresolved_groups(members, labels, join.min_percent),
            F.max("n_due"),
            scratch,
        )
        if not max_pending:
            return labels
        # Sample about n_probes pending members per group, compare them with the group's other
        # components, then remove them from the group.
        is_sampled = pmod(xxhash64("a.node", lit(n_probes)), col("n_due")) < n_probes
        is_probe = is_sampled & col("due")
        targets = members.select(
            "shingle", col("a").alias("b"), col("component").alias("other")
        )
        candidate_pairs = (
            members.filter(is_probe)
            .join(targets, "shingle")
            .filter("component != other")
        )
        edges, n_edges = checkpoint_and_measure(
            _links_among(candidate_pairs, segments, join.min_percent),
            count("*"),
            scratch,
        )
        if n_edges:
            labels = connected_components(
                labels.union(edges.drop("similarity")), scratch
            )
        if max_pending <= n_probes:
            return labels
        members = members.filter(~is_probe & (col("n_due") > n_probes)).select(
            "shingle", "a"
        )
        n_probes *= PROBE_GROWTH


def _build_sets_and_nodes(
    docs: DataFrame, join: JaccardJoin, scratch: str
) -> tuple[DataFrame, ...]:
    """Return every row's shingle set, and one node per distinct set that could have a match."""
    set_metadata = map_with_frequencies(
        docs.select(document_id(), text_variant(), sanitize_text()),
        lambda part: shingle_sets(part["text"], join.shingle_words)[0],
        partial(_describe_sets, join=join),
        _SETS_SCHEMA,
        join.block_bytes,
    )
    sets = checkpoint(
        set_metadata.withColumn("node", monotonically_increasing_id()), scratch
    )
    nodes = keep_latest_per_key(
        sets.filter(all_not_null("set_key")), ["set_key"], ["node"]
    )
    return sets, checkpoint(nodes, scratch)


def _assign_components(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each row's set size and, if it could match, its component's size and ``first`` row."""
    with scratch_folder(docs.sparkSession) as scratch:
        sets, nodes = _build_sets_and_nodes(docs, join, scratch)
        is_candidate = all_not_null("set_key")
        doc_columns = ["doc_id", "variant", "n_shingles"]
        components = nodes.join(
            _label_nodes(nodes, join, scratch), "node", "left"
        ).select("set_key", coalesce("component", "node").alias("component"))
        assignments = checkpoint(
            sets.join(components, "set_key").select(*doc_columns, "component"), scratch
        )
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "variant")
        representatives = assignments.groupBy("component").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_members")
        )
        enriched = assignments.join(
            broadcast_if_small(representatives, LOOKUP_BYTES, scratch), "component"
        )
        return checkpoint(
            union_by_name(
                enriched.drop("component"),
                sets.filter(~is_candidate).select(doc_columns),
            )
        )


def group_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_members`` per row of ``doc_id`` and ``text``.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``. A
    text shorter than the shingle size yields one shingle; a text that is null or has no words
    yields none and forms a singleton. Texts are compared in full, and the threshold is inclusive.
    Repeated rows are treated like any other duplicates, a component's id is null only if all its
    ids are null, empty input returns no rows, and other columns are ignored.
    """
    return _assign_components(docs, join).select(
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("n_members", lit(1)).alias("n_members"),
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the lowest id in each ``group_near_duplicates`` component, unchanged."""
    is_representative = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("variant") == col("first.variant")
    )
    row_counts = (
        _assign_components(docs, join)
        .filter(col("n_members") > 1)
        .groupBy("doc_id", "variant", is_representative.alias("is_first"))
        .count()
    )
    duplicates = broadcast_if_small(
        row_counts.filter(~col("is_first") | (col("count") > 1))
    )
    deduplicated = join_results(docs, duplicates, "left").filter(col("found").isNull())
    # A representative that appears more than once was dropped entirely, so restore one copy.
    repeated_representatives = duplicates.filter("is_first")
    if not repeated_representatives.isEmpty():
        deduplicated = deduplicated.union(
            join_results(docs, repeated_representatives, "inner").dropDuplicates(
                ["found"]
            )
        )
    return deduplicated.select("doc.*")


def similar_pairs(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    The first DataFrame holds the set ids ``low`` and ``high`` with their ``similarity``. The second
    maps each ``doc_id`` to its ``set_id``, which is null if it cannot have a duplicate or a match.
    Identical sets are never paired, but n near-duplicates can produce O(n^2) pairs, so use the
    connected components for deduplication.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        sets, nodes = _build_sets_and_nodes(docs, join, scratch)
        segments = checkpoint(_split_into_segments(nodes, join.fragment_bits), scratch)
        members = _build_prefix_groups(nodes)
        candidate_pairs = members.join(members.toDF("shingle", "b"), "shingle").filter(
            "a.node < b.node"
        )
        sets_with_ids = sets.join(
            nodes.select("set_key", col("node").alias("set_id")), "set_key", "left"
        )
        edges = _links_among(candidate_pairs, segments, join.min_percent)
        return checkpoint(edges), checkpoint(sets_with_ids.select("doc_id", "set_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 80%."""
    return group_near_duplicates(read_input(spark, data_dir, DOCUMENTS))
