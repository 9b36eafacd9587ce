"""Tests for the run-length index and substring deduplication against brute force."""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spokehouse.llm.arrays import get_binary_buffers
from spokehouse.llm.repeats import (
    RepeatSearchConfig,
    deduplicate_substrings,
    drop_repeats,
    repeated_passages,
)
from spokehouse.llm.run_index import RunLengthIndex
from tests.llm.support import (
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_dir, collect_tuples

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from([0, 97, 255]), max_size=40).map(bytes), min_size=1
)


def brute_force_repeats(rows: list[tuple], min_length: int = 100) -> list[tuple]:
    """Remove repeated substrings of at least `min_length` bytes. Rows must be in corpus order."""
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, deduplicated))
    return results


def build_index(strings: list[bytes]) -> RunLengthIndex:
    return RunLengthIndex(*get_binary_buffers(pa.array(strings)))


@settings(deadline=None, database=None)
@given(strings=BYTE_STRING_LISTS, length=st.integers(1, 12))
def test_index_finds_longest_common_prefixes_and_repeats(strings, length):
    index = build_index(strings)
    suffixes = {
        int(start) + offset: string[offset:]
        for start, string in zip(index.string_starts, strings)
        for offset in range(len(string))
    }
    suffix_array = sorted(suffixes, key=suffixes.get)
    prev_suffixes = {
        position: suffixes[prev]
        for prev, position in zip(suffix_array, suffix_array[1:])
    }
    actual = [entry for step in index.matching_statistics() for entry in zip(*step[1:])]
    assert sorted(position for position, _, _ in actual) == sorted(suffixes)
    for position, match, n_bytes in actual:
        prefix = os.path.commonprefix(
            [suffixes[position], prev_suffixes.get(position, b"")]
        )
        assert n_bytes == len(prefix) and (
            not prefix or suffixes[match].startswith(prefix)
        )

    windows = {
        pos: suffix[:length]
        for pos, suffix in suffixes.items()
        if len(suffix) >= length
    }
    first_positions = {window: pos for pos, window in reversed(windows.items())}
    repeat_positions = [
        pos for pos, window in windows.items() if first_positions[window] < pos
    ]
    assert index.later_occurrences(length).tolist() == repeat_positions


def test_duplicate_strings_do_not_increase_run_count():
    strings = [prose(n, 20).encode() for n in range(5)]
    assert (
        build_index(sorted(strings * 50)).n_runs == build_index(sorted(strings)).n_runs
    )


def test_sample_deduplication_matches_brute_force(spark):
    rows = sorted(read_sample_rows("documents", "doc_id", "text", scale="sf0.001"))
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_repeats(rows)
    ]
    assert_rows(repeated_passages(spark, sample_dir("sf0.001")), expected)


def test_matches_respect_min_length_and_document_boundaries(spark):
    ascii_text = prose(1, 80).encode("ascii", "ignore").decode()
    texts = [
        ascii_text,
        f"#{ascii_text[:99]}#",
        f"%{ascii_text[:100]}%",
        "z" * 100,
        "y" * 101,
        "ab" * 400,
    ]
    texts += [prose(2, 40)[:60], prose(2, 40)[60:120], prose(2, 40)[:120]]
    texts.append(ascii_text[:100] + ascii_text[-100:])
    rows = list(enumerate(texts))
    actual = collect_tuples(
        deduplicate_substrings(make_documents_df(spark, rows)).orderBy("doc_id")
    )
    assert actual == brute_force_repeats(rows)
    assert [row[1] - len(row[3]) for row in actual] == [
        0,
        0,
        100,
        0,
        100,
        798,
        0,
        0,
        0,
        200,
    ]


@pytest.mark.parametrize("anchor_bytes", [3, 9])
def test_frequent_anchors_and_small_shards_do_not_change_results(spark, anchor_bytes):
    rng = random.Random(anchor_bytes)
    phrases = [prose(n, 3) for n in range(6)] + list("abé ")
    rows = [(n, "".join(rng.choices(phrases, k=rng.randrange(30)))) for n in range(150)]
    config = RepeatSearchConfig(
        20, anchor_bytes, 10, shard_bytes=20_000, block_bytes=200_000
    )
    result_df = deduplicate_substrings(make_documents_df(spark, rows), config).orderBy(
        "doc_id"
    )
    assert collect_tuples(result_df) == brute_force_repeats(rows, 20)


def test_returns_one_result_per_edge_case_row(spark):
    long_text = prose(9, 320_000)
    rows = [
        (1, None),
        (2, ""),
        (3, prose(1)),
        (4, long_text + prose(1)),
        (None, long_text[-500:]),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, [*rows, rows[2]]))
    result_df = deduplicate_substrings(docs_df).select(
        "doc_id", col("kept").cast("string")
    )
    assert_rows(
        result_df, [(1, ""), (2, ""), rows[2], rows[2], (4, long_text), (None, "")]
    )
    assert deduplicate_substrings(make_documents_df(spark, [])).count() == 0


def test_drop_repeats_preserves_multibyte_characters_and_other_columns(spark):
    shared = prose(1, 30)
    rows = [
        (1, f"ä{shared}😀", "a"),
        (2, f"Ĥ{shared}😁", "b"),
        (3, f" {shared}\n"),
        (4,),
        (5, " "),
    ]
    expected_df = make_documents_df(spark, [rows[0], (2, "Ĥ😁", "b"), *rows[3:]])
    result_df = drop_repeats(with_conflicting_columns(make_documents_df(spark, rows)))
    assert_rows(result_df, collect_tuples(with_conflicting_columns(expected_df)))
