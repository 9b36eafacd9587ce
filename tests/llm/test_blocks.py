"""Tests for word splitting and the corpus-wide frequencies passed to each block."""

import re
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import blocks
from spokehouse.llm.blocks import map_with_frequencies
from spokehouse.llm.words import split_normalized_words, shingle_hashes, split_words
from tests.llm.support import make_documents_df, prose
from tests.support import assert_rows


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text("aZ9 .-\n\x00éÉßΣς—ﬁ東😀\u0301\u00a0"), min_size=1))
def test_normalized_words_are_casefolded_alphanumeric_runs(texts):
    words = split_normalized_words(pa.array(texts))
    normalized = (unicodedata.normalize("NFKD", text).casefold() for text in texts)
    expected = [re.findall(r"[\w\u0301]+", text) for text in normalized]
    assert list(map(words.spell, words.offsets, words.offsets[1:])) == expected


@pytest.mark.parametrize("fan_out", [blocks.MAX_FAN_OUT, 4], ids=["direct", "relayed"])
def test_every_block_receives_corpus_wide_frequencies(spark, monkeypatch, fan_out):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    rows = [(n, prose(n if n % 3 else 0, 40) + " x" * 800) for n in range(90)] + [
        (90, "")
    ]
    word_counts = Counter(word for _, text in rows for word in text.split())

    def hash_words(batch):
        return shingle_hashes(split_words(batch["text"]), 1)[0]

    def lookup_counts(batch, frequencies):
        words = split_words(batch["text"])
        return {
            "word": words.spell(0, len(words.codes)),
            "count": frequencies.of(hash_words(batch)),
        }

    schema = pa.schema({"word": pa.string(), "count": pa.int64()})
    result_df = map_with_frequencies(
        make_documents_df(spark, rows),
        hash_words,
        lookup_counts,
        schema,
        block_bytes=3000,
    )
    assert_rows(
        result_df,
        [(word, min(word_counts[word], 65_535)) for word in word_counts.elements()],
    )
