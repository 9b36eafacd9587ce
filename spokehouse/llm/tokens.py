"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spokehouse.llm.arrays import binary_array, get_binary_buffers, lengths_to_offsets
from spokehouse.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Token id columns store the raw bytes of an array with this dtype.
ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 500
# Rare word used as a delimiter when encoding many words in one call, to split their ids afterward.
_SEPARATOR = "\x01"
# Probe text, encoded both whole and word by word to detect whitespace-sensitive tokenizers.
_SPACING_PROBE = (
    " It's  a New York test,\tof 12 34 . .\n\n'll \u0301e\r\nΟΔΟΣ\vx\fthe the 東 京 "
)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer definition so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


class Encoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer discards whitespace, a word's encoding does not depend on its context. Each
    distinct word is then encoded once and cached, which is several times faster than encoding
    every text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        self.ignores_spacing = per_word_ids == self._ids(_SPACING_PROBE)
        self._divider_ids = self._ids(_SEPARATOR)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, with ``end_id`` appended to each text."""
        if self.ignores_spacing:
            words = split_words(texts)
            data, byte_offsets = get_binary_buffers(
                self._look_up(words.vocabulary.cast(pa.string()))
            )
            ids, offsets = words.expand(
                data.view(ID_TYPE), byte_offsets // ID_TYPE.itemsize
            )
        else:
            encoded = [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]
            ids, offsets = np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses.

        A full cache evicts its newer half, since common words tend to be in the older half.
        """
        if self._known.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        word_idx = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_words, batches)]
        )
        self._known = pa.concat_arrays([self._known, misses])
        return self._known_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.to_pylist()
        ids = np.array(self._ids(f" {_SEPARATOR} ".join([*texts, ""])), ID_TYPE)
        ends = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) != 1 or len(ends) != len(texts):
            return pa.array(
                [np.array(self._ids(text), ID_TYPE).tobytes() for text in texts]
            )
        return binary_array(
            np.delete(ids, ends), lengths_to_offsets(np.diff(ends, prepend=-1) - 1)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    return Encoder(definition)
