"""Test the encoder against the reference tokenizer, and token files with exact round trips."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32, lit
from tokenizers import Tokenizer

from spokehouse.llm import token_files, tokens
from spokehouse.llm.token_files import (
    BLOCK_IDS,
    TokenFile,
    pack_bits,
    packed_token_ids,
    read_token_files,
    read_token_ranges,
    unpack_bits,
    write_token_files,
)
from spokehouse.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.support import (
    make_documents_df,
    prose,
    read_sample_rows,
    encode_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, collect_dicts, sample_dir

EDGE_CASE_FRAGMENTS = [*"ab'sΣİé1. \t\n\x01\x1c\x85 ́😀", "<|endoftext|>", "'ll", "the"]
EDGE_CASE_TEXT = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)
TEXT_LISTS = st.lists(EDGE_CASE_TEXT | st.text(), min_size=1)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    assert encoder.ignores_spacing == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(max_examples=150, deadline=None, database=None)
@given(texts=TEXT_LISTS)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts), 1)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1000)
    encoder = Encoder(Path(default_tokenizer_path()).read_text("utf-8"))
    for text in map(prose, [1, 2, 1, 3, 2]):
        assert encoder.encode(pa.array([text]), 1)[0].tolist() == encode_text(text, 1)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_exact_bit_width(bits):
    for count in (0, 1, 8, 77):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, count, np.uint32)
        expected_int = sum(
            int(token) << (bits * index) for index, token in enumerate(ids)
        )
        packed = pack_bits(ids, bits)
        assert packed == expected_int.to_bytes((bits * count + 7) // 8, "little")
        assert unpack_bits(packed, bits, count).tolist() == ids.tolist()


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_sample_documents_round_trip_through_token_files(spark):
    rows = sorted(read_sample_rows("documents", "doc_id", "text", scale="sf0.001"))
    ids = [encode_text(text, 1) for _, text in rows]
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        for (doc_id, _), token_ids, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert_rows(packed_token_ids(spark, sample_dir("sf0.001")), expected)


def test_edge_case_rows_stay_ordered_across_files(spark, tmp_path):
    sorted_rows = [
        (-5, None),
        (1, ""),
        (2, "a"),
        (2, "b"),
        (2, "b"),
        (3, prose(1, 40_000)),
    ]
    sorted_rows += [*((n, prose(n)) for n in range(4, 20)), (None, "last")]
    docs_df = with_conflicting_columns(make_documents_df(spark, sorted_rows[::-1]))
    write_token_files(docs_df, str(tmp_path), default_tokenizer_path(), 70_000, 60_000)
    actual = collect_dicts(read_token_files(spark, str(tmp_path)).orderBy("start"))
    ids = [encode_text(text, 70_000) for _, text in sorted_rows]
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in sorted_rows]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == ids
    assert [row["start"] + row["n_tokens"] for row in actual] == list(
        accumulate(map(len, ids))
    )

    files = [TokenFile(pa.OSFile(str(path))) for path in sorted(tmp_path.glob("*.ids"))]
    assert len(files) > 2 and {file.bits for file in files} == {17}
    largest_file = max(files, key=len)
    file_ids = largest_file.read(0, len(largest_file))
    assert largest_file.document(3).tolist() == ids[5]
    for start, end in [
        (0, 1),
        (BLOCK_IDS - 3, BLOCK_IDS + 5),
        (len(file_ids) - 1, len(file_ids)),
    ]:
        assert largest_file.read(start, end).tolist() == file_ids[start:end].tolist()
    with pytest.raises(KeyError):
        largest_file.document(0)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), default_tokenizer_path(), 1)


def test_reads_token_ranges_across_documents_and_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "_STRETCH_BITS", 9)
    rows = [(n, prose(n)) for n in range(20)]
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), default_tokenizer_path(), 1, 3000
    )
    assert len(list(tmp_path.glob("*.ids"))) > 3
    ids = np.concatenate([encode_text(text, 1) for _, text in rows]).astype("<u4")
    valid_ranges = [(start, start + 700) for start in range(0, len(ids) - 700, 211)]
    valid_ranges += [(0, len(ids)), (len(ids) - 1, len(ids))]
    edge_cases = [
        valid_ranges[0],
        (None, 5),
        (5, None),
        (5, 5),
        (9, 5),
        (-1, 5),
        (0, len(ids) + 1),
    ]
    ranges_df = frame(
        spark, "start long, end long", valid_ranges + edge_cases
    ).withColumn("ids", lit("extra"))
    assert_rows(
        read_token_ranges(ranges_df, str(tmp_path)).withColumn("ids", crc32("ids")),
        [(start, end, zlib.crc32(ids[start:end])) for start, end in valid_ranges],
    )


def test_empty_input_produces_no_token_data(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), default_tokenizer_path(), 1
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    ranges_df = frame(spark, "start long, end long", [(0, 1)])
    assert read_token_ranges(ranges_df, str(tmp_path)).count() == 0


def test_rejects_token_file_without_footer():
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(bytes(100)))
