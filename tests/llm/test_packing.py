"""Tests for best-fit decreasing against brute force, and for lossless sequence packing."""

import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
    packed_pieces,
)
from spokehouse.llm.tokens import default_tokenizer_path
from tests.llm.support import (
    make_documents_df,
    prose,
    read_sample_rows,
    encode_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_dicts, sample_dir


def assert_contiguous_packing(chunks: list[dict], capacity: int) -> Counter:
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None, database=None)
@given(data=st.data(), capacity=st.integers(1, 70))
def test_assigns_each_chunk_to_best_fitting_sequence(data, capacity):
    lengths = np.array(data.draw(st.lists(st.integers(1, capacity))), np.int64)
    sequence_ids, offsets = best_fit_decreasing(lengths, capacity)
    free_space = {}
    for i in np.argsort(-lengths, kind="stable"):
        best_fit = min(
            space for space in (*free_space.values(), capacity) if space >= lengths[i]
        )
        assert (
            free_space.get(sequence_ids[i], capacity)
            == best_fit
            == capacity - offsets[i]
        )
        free_space[sequence_ids[i]] = best_fit - lengths[i]


def test_packs_entire_sample_with_little_padding(spark):
    chunks = collect_dicts(packed_pieces(spark, sample_dir("sf0.01")))
    expected = set()
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        ids = np.array(encode_text(text, 2), "<u4")
        for start in range(0, len(ids), 4096):
            window = ids[start : start + 4096]
            expected.add(
                (doc_id, start, len(window), zlib.crc32(window.tobytes()), len(ids))
            )
    assert sorted(tuple(chunk.values())[:5] for chunk in chunks) == sorted(expected)
    sequence_lengths = assert_contiguous_packing(chunks, 4096)
    assert sequence_lengths.total() >= 0.99 * 4096 * len(sequence_lengths)


def test_packs_edge_case_rows_identically_regardless_of_partitioning(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, prose(1, 20_000)),
    ]
    rows += [(n, prose(n, n)) for n in range(6, 40)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df, repacked_df = (
        pack_documents(df, default_tokenizer_path(), capacity=100, block_bytes=40_000)
        for df in (docs_df, docs_df.repartition(5))
    )
    chunks = collect_dicts(packed_df)
    assert_rows(repacked_df, [tuple(chunk.values()) for chunk in chunks])
    assert_contiguous_packing(chunks, 100)
    actual = Counter(
        (chunk["doc_id"], chunk["start"] + i, token)
        for chunk in chunks
        for i, token in enumerate(np.frombuffer(chunk["ids"], "<u4").tolist())
    )
    assert actual == Counter(
        (n, *indexed_token)
        for n, text in rows
        for indexed_token in enumerate(encode_text(text, 2))
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs_df = make_documents_df(
        spark, [(1, "a a a a a a a a a"), (2, "b b"), (3, "c c c c"), (4, "d d")]
    )
    chunks_df = pack_documents(docs_df, default_tokenizer_path(), capacity=6)
    a, b, c, d = (encode_text(letter, 2)[0] for letter in "abcd")
    actual = collect_dicts(
        assemble_sequences(chunks_df, pad_id=7, capacity=6).orderBy("sequence_id")
    )
    assert [
        (np.frombuffer(row["ids"], "<u4").tolist(), row["boundaries"]) for row in actual
    ] == [
        ([a, a, a, a, a, a], [0]),
        ([c, c, c, c, 2, 7], [0]),
        ([a, a, a, 2], [0]),
        ([b, b, 2, d, d, 2], [0, 3]),
    ]


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(make_documents_df(spark, []), default_tokenizer_path()).count()
        == 0
    )
