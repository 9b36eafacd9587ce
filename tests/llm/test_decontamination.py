"""Tests for SimHash windows and indexing against brute force, and for detecting injected leaks."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from spokehouse.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    benchmark_leaks,
    drop_contaminated,
    find_contamination,
    shards_by_length,
    weighted_jaccard,
    weighted_shingles,
    window_fingerprints,
)
from tests.llm.support import (
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    replace_words_at,
)
from tests.support import assert_rows, frame, sample_dir, collect_tuples

BENCHMARK_ITEMS = [(1, prose(1, 20)), (2, prose(2, 90)), (3, prose(3, 300))]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return frame(spark, "item_id long, text string", items)


def test_window_fingerprints_match_bitwise_majority():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 1500, np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    sizes = [1, 8, 255, 256, 700]
    for size, actual in zip(sizes, window_fingerprints(hashes, sizes)):
        majority_bits = [
            2 * bits[i : i + size].sum(axis=0) > size for i in range(len(actual))
        ]
        assert (actual == np.packbits(majority_bits).view(np.uint64)).all()


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 13])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 1 << 64, 40, np.uint64)[rng.integers(0, 40, 60)]
    bit_flips = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 3).view(
        np.uint64
    )
    probes = rng.choice(fingerprints, 3000) ^ bit_flips
    distances = np.bitwise_count(probes[:, None] ^ fingerprints)
    expected = {(i, j, distances[i, j]) for i, j in np.argwhere(distances <= radius)}
    assert (
        expected and set(HammingIndex(fingerprints, radius).search(probes)) == expected
    )


def test_finds_all_sample_leaks_without_false_positives(spark):
    docs = read_sample_rows("documents", "doc_id", "text")
    items = read_sample_rows("benchmark", "item_id", "text")

    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.casefold()))

    items = [(item_id, normalize(text)) for item_id, text in items]
    docs = [(doc_id, normalize(text)) for doc_id, text in docs]
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert_rows(
        benchmark_leaks(spark, sample_dir("sf0.01")).select("doc_id", "item_id"),
        expected,
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1000])
def test_matching_tolerates_case_punctuation_and_small_edits(spark, shard_bytes):
    short_item, medium_item, long_item = (text for _, text in BENCHMARK_ITEMS)
    rows = [
        (1, f"{prose(10, 7)} {short_item}\n{prose(11)} {short_item}"),
        (2, f"{prose(12, 30)}:{medium_item.upper().replace(' ', ', ')}"),
        (3, f"{replace_words_at(long_item, 150)} {prose(13)}"),
        (4, medium_item.rsplit(" ", 2)[0]),
        (5, f"{prose(14)} {' '.join(medium_item.split()[:45])}"),
        (6, f"{' '.join(medium_item.split()[45:])} {prose(15)}"),
    ]
    matches_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark),
        shard_bytes=shard_bytes,
    )
    assert_rows(
        matches_df.select(
            "doc_id", "item_id", "first_word", "n_words", col("similarity") == 1
        ),
        [
            (1, 1, 7, 20, True),
            (2, 2, 30, 90, True),
            (3, 3, 0, 300, False),
            (4, 2, 0, 88, False),
        ],
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(min_similarity=0.5)])
def test_finds_all_edited_copies_meeting_similarity_threshold(spark, matching):
    # Synthetic items and deliberately corrupted copies. Some share a prefix or contain repeats.
    def generate_words(seed: int, n_words: int) -> list[str]:
        return prose(seed, n_words).replace("é", "e").replace("ä", "a").split()

    items = [generate_words(size, size) for size in range(15, 60)]
    items += [items[20][:30] + generate_words(60, 3), generate_words(61, 6) * 5]
    texts = []
    for n, item in enumerate(items):
        for pos in (0, 1, 2, 3, len(item) // 2, len(item) - 2):
            for edit in (["changed"], [], [item[pos], "added"]):
                edited = item[:pos] + edit + item[pos + 1 :]
                texts.append(
                    generate_words(100 + n, n % 3 * 4)
                    + edited
                    + generate_words(200 + n, pos % 2 * 6)
                )
    item_shingles = [weighted_shingles(item, 5) for item in items]
    expected = []
    for doc_id, text in enumerate(texts):
        doc_shingles = weighted_shingles(text, 5).keys()
        for n in (
            n for n in range(len(items)) if doc_shingles & item_shingles[n].keys()
        ):
            size = len(items[n])
            windows = (
                text[pos : pos + size] for pos in range(max(1, len(text) - size + 1))
            )
            max_similarity = max(
                weighted_jaccard(weighted_shingles(w, 5), item_shingles[n])
                for w in windows
            )
            if max_similarity >= matching.min_similarity:
                expected.append((doc_id, n, max_similarity))
    docs, items = ([*enumerate(map(" ".join, rows))] for rows in (texts, items))
    matches = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), matching
    )
    matches = collect_tuples(matches.select("doc_id", "item_id", "similarity"))
    assert len(matches) == len(expected) > 0
    assert sorted(matches) == expected


def test_matches_short_or_unsegmented_items_at_character_level(spark):
    # The questions and their surrounding text are synthetic.
    question = "小明有三个苹果，又买了五个苹果，现在他一共有几个苹果"
    clauses = "甲有一本书，乙有两本书，丙有三本书，丁有四本书，共有几本书"
    items = [
        BENCHMARK_ITEMS[0],
        (2, question),
        (3, "Who wrote Hamlet?"),
        (4, clauses),
        (5, "Why not?"),
    ]
    rows = [
        (1, f"练习：请问{question}呢？"),
        (2, f"{prose(30, 9)} WHO wrote: hamlet {BENCHMARK_ITEMS[0][1]}"),
        (3, f"已知{clauses}呢"),
        (4, question.replace("小明", "小红")),
        (5, "小明有三个苹果。Who wrote this? Why not?"),
    ]
    docs_df = make_documents_df(spark, rows)
    items = make_benchmark_df(spark, items)
    matches_df = find_contamination(docs_df, items)
    assert_rows(
        matches_df.select(
            "doc_id", "item_id", "first_word", "n_words", col("similarity") == 1
        ),
        [
            (1, 2, 1, 3, True),
            (2, 3, 9, 3, True),
            (2, 1, 12, 20, True),
            (3, 4, 0, 5, True),
            (4, 2, 0, 3, False),
        ],
    )
    assert_rows(drop_contaminated(docs_df, items).select("doc_id"), [(5,)])


def test_groups_large_benchmark_by_length_into_bounded_shards(spark):
    items = [(n, prose(n, 10 + n % 12 if n % 3 else 30)) for n in range(120)]
    shards = [
        s["text"].to_pylist()
        for s in shards_by_length(make_benchmark_df(spark, items * 2), 3000)
    ]
    assert sorted(text for shard in shards for text in shard) == sorted(
        text for _, text in items
    )
    assert max(len("".join(shard).encode()) for shard in shards) <= 3000
    lengths = [{len(text.split()) for text in shard} for shard in shards]
    assert sum(map(len, lengths)) < len(set().union(*lengths)) + len(shards)


def test_rejects_fingerprint_candidates_below_similarity_threshold(spark):
    docs_df = make_documents_df(
        spark, [(1, replace_words_at(BENCHMARK_ITEMS[1][1], 40))]
    )
    assert (
        find_contamination(
            docs_df, make_benchmark_df(spark), MatchConfig(radius=19)
        ).count()
        == 1
    )
    strict_config = MatchConfig(radius=19, min_similarity=0.99)
    assert (
        find_contamination(docs_df, make_benchmark_df(spark), strict_config).count()
        == 0
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = BENCHMARK_ITEMS[0][1]
    clean_rows = [
        (1, None, None),
        (2, "", None),
        (3, "the of and to", None),
        (None, prose(20), "xx"),
    ]
    contaminated_rows = [
        (None, item),
        (5, item),
        (5, item),
        (6, f"{prose(21, 400_000)} {item}"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    benchmark_df = make_benchmark_df(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "the of and to")]
    )
    matches_df = find_contamination(docs_df, benchmark_df).select("doc_id", "item_id")
    assert_rows(matches_df, [(doc_id, None) for doc_id, _ in contaminated_rows])
    expected_df = with_conflicting_columns(make_documents_df(spark, clean_rows))
    assert_rows(
        drop_contaminated(docs_df, benchmark_df, shard_bytes=200),
        collect_tuples(expected_df),
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, prose(1))]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
