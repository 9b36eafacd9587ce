"""Word tokenization and shingle hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from spokehouse.llm.arrays import (
    binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    expand_ranges,
    mix_hash64,
)

_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)
# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_ASCII_NORMALIZATION_TABLE = re.sub(
    rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text i consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``.
    Per-word operations run once per vocabulary entry instead of once per occurrence.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        """Dictionary-encode lists of words, dropping empty strings."""
        strings = word_lists.flatten()
        is_non_empty = pc.binary_length(strings).to_numpy() > 0
        encoded = pc.dictionary_encode(strings.filter(is_non_empty))
        offsets = lengths_to_offsets(is_non_empty)[
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        ]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def expand(
        self, tokens: np.ndarray, token_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word to its vocabulary entry's tokens; return them with per-text offsets."""
        lengths = np.diff(token_offsets)[self.codes]
        return (
            tokens[expand_ranges(token_offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )

    def spell(self, start: int, end: int) -> list[str]:
        return self.vocabulary.take(self.codes[start:end]).to_pylist()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and control characters 9 to 13)."""
    return Words.from_lists(pc.ascii_split_whitespace(texts))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into alphanumeric words, applying case folding and Unicode normalization."""
    data, offsets = get_binary_buffers(texts)
    ascii_normalized = np.frombuffer(
        data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), np.uint8
    )
    words = split_words(binary_array(ascii_normalized, offsets).view(pa.string()))
    # ASCII-only words are already normalized; the rest may still split into multiple tokens.
    is_ascii = pc.string_is_ascii(words.vocabulary).to_numpy(zero_copy_only=False)
    normalized = pc.utf8_lower(
        pc.utf8_normalize(words.vocabulary.filter(~is_ascii), "NFKD")
    )
    normalized = pc.replace_substring(
        pc.replace_substring(normalized, "ß", "ss"), "ς", "σ"
    )
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " ")
    tokens = split_words(pc.replace_with_mask(words.vocabulary, ~is_ascii, normalized))
    return Words(tokens.vocabulary, *words.expand(tokens.codes, tokens.offsets))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``width``-word shingles in text order, with per-text offsets.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    entries = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    entry_hashes = np.fromiter(map(xxh3_64_intdigest, entries), np.uint64, len(entries))
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[expand_ranges(starts[:-1], words.counts)] = entry_hashes[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        hashes *= _SHINGLE_BASE
        hashes += padded[step : step + len(hashes)]
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    return mix_hash64(
        hashes[expand_ranges(starts[:-1], n_shingles)]
    ), lengths_to_offsets(n_shingles)
