"""Tests for the Jaccard join and connected components against an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from spokehouse.llm import blocks, jaccard
from spokehouse.llm.components import connected_components
from spokehouse.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.support import (
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    replace_words_at,
)
from tests.support import assert_rows, frame, sample_dir, collect_tuples


def brute_force_jaccard(
    rows: list[tuple], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (overlap := len(left & right)) and 100 * overlap >= threshold_pct * len(
            left | right
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [(n, len(shingles[n]), min(groups[n]), len(groups[n])) for n in shingles]


def test_sample_components_match_brute_force(spark):
    expected = brute_force_jaccard(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    )
    assert any(n_members > 1 for *_, n_members in expected)
    assert_rows(near_duplicate_groups(spark, sample_dir("sf0.001")), expected)


def test_components_match_brute_force_with_limited_fan_out(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 4)
    rows = [(n, replace_words_at(prose(n % 25), n)) for n in range(40)] + [
        (40, None),
        (41, ""),
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), JaccardJoin(block_bytes=400)
    )
    assert_rows(groups_df, brute_force_jaccard(rows))


def test_handles_threshold_boundary_transitive_matches_and_short_texts(spark):
    words = prose(1, 300).split()
    chain_rows = [(10 + n, " ".join(words[100 + 8 * n :][:100])) for n in range(10)]
    boundary_rows = [
        (1, " ".join(words[:44])),
        (2, " ".join(words[:54])),
        (3, " ".join(words[:35])),
    ]
    short_texts = [
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "",
        " ",
        None,
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    rows = chain_rows + boundary_rows + list(enumerate(short_texts, 30))
    expected = brute_force_jaccard(rows)
    assert {(1, 40, 1, 2), (2, 50, 1, 2), (3, 31, 3, 1), (19, 96, 10, 10)} <= set(
        expected
    )
    assert_rows(group_near_duplicates(make_documents_df(spark, rows)), expected)


@pytest.mark.parametrize("percent, fragment_bits", [(80, 0), (70, 2)])
def test_large_groups_of_partly_similar_texts_match_brute_force(
    spark, percent, fragment_bits
):
    rng = random.Random(percent)
    rows = [(n, " ".join(rng.sample("abcdefghijklmnopqr", 8))) for n in range(400)]
    config = JaccardJoin(1, percent, fragment_bits, block_bytes=5_000)
    assert_rows(
        group_near_duplicates(make_documents_df(spark, rows), config),
        brute_force_jaccard(rows, 1, percent),
    )


def test_candidate_pairs_are_bounded_for_near_duplicates_and_templated_texts(
    spark, monkeypatch
):
    candidate_counts = []
    original_links_among = jaccard._links_among

    def spy_links_among(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("a.node", "b.node").distinct().count()
        )
        return original_links_among(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_links_among", spy_links_among)
    rows = [(n, replace_words_at(prose(1), n % 120, to=f"w{n}")) for n in range(1000)]
    templated_rows = [(n, f"{prose(2)} {prose(n, 24)}") for n in range(1000, 2000)]
    groups_df = group_near_duplicates(make_documents_df(spark, rows + templated_rows))
    assert_rows(groups_df.groupBy("n_members").count(), [(1000, 1000), (1, 1000)])
    assert sum(candidate_counts) < 20 * len(rows)


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long_text = prose(9, 400_000)
    retained_rows = [
        (1, prose(1)),
        (1, prose(2)),
        (None, prose(3)),
        (4, None),
        (4, None),
        (5, ""),
    ]
    retained_rows.append((6, long_text))
    duplicate_rows = [
        (1, prose(1)),
        (None, prose(1)),
        (None, prose(3)),
        (7, replace_words_at(long_text, 5)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, retained_rows + duplicate_rows)
    )
    assert_rows(
        group_near_duplicates(docs_df).select("doc_id", "component_id", "n_members"),
        [(1, 1, 3), (1, 1, 3), (None, 1, 3), (1, 1, 1), (5, 5, 1), (6, 6, 2), (7, 6, 2)]
        + [(None, None, 2), (4, 4, 1)] * 2,
    )
    assert_rows(
        drop_near_duplicates(docs_df),
        collect_tuples(
            with_conflicting_columns(make_documents_df(spark, retained_rows))
        ),
    )


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    words = prose(1).split()
    rows = [
        (n, " ".join(words[: 4 + size]))
        for n, size in enumerate([40, 40, 45, 50, 60, 5])
    ]
    edges_df, membership_df = similar_pairs(
        make_documents_df(spark, [*rows, (6, None), (7, prose(2))])
    )
    set_ids = dict(collect_tuples(membership_df))
    assert set_ids[0] == set_ids[1] and set_ids[6] is set_ids[7] is None
    expected = {(0, 2): 40 / 45, (0, 3): 40 / 50, (2, 3): 45 / 50, (3, 4): 50 / 60}
    assert_rows(
        edges_df,
        [
            (*sorted(map(set_ids.get, pair)), similarity)
            for pair, similarity in expected.items()
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges_df = frame(
        spark, "a long, b long", [*zip(nodes, nodes[1:]), (300, 301), (400, 400)]
    )
    assert_rows(
        connected_components(edges_df), [*((n, 0) for n in range(1, 200)), (301, 300)]
    )
