"""Quality filtering: reject documents whose character or word distribution matches no language.

Each language's reference is a pair of histograms fitted on the corpus itself: one over character
classes, and one over its most common words with a final bin for all other words. A document is
compared with every reference by Jensen-Shannon distance and scored against the nearest, so it is
not penalized for a missing or incorrect language tag.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, struct

from spokehouse.llm.arrays import (
    get_binary_buffers,
    run_start_mask,
    factorize,
    map_slices,
    offsets_to_row_indices,
    row_sums,
    slice_batches,
)
from spokehouse.llm.tables import DOCUMENTS, document_id, sanitize_text
from spokehouse.llm.words import Words, split_normalized_words, split_words
from spokehouse.operators.rows import repartition_scan
from spokehouse.session import checkpoint, scratch_folder
from spokehouse.sources.snapshot import read_input
from spokehouse.tasks import map_batches

SYMBOLS = "#*$%&|<>"
# Explicitly listed characters take precedence; all others are classified by Unicode category.
LISTED_CLASSES = {
    "space": " \t",
    "line break": "\n\v\f\r",
    "punctuation": ".,;:'\"()-",
    "emphasis": "!?",
    "symbol": SYMBOLS + "@/\\_[]{}",
}
CATEGORY_CLASSES = {
    "lower case": ("Ll",),
    "upper case": ("Lu", "Lt"),
    "uncased letter": ("Lo", "Lm", "M"),
    "digit": ("N",),
    "space": ("Z",),
    "punctuation": ("P",),
    "symbol": ("S",),
    "control": ("C",),
}
CHARACTER_CLASSES = tuple({**CATEGORY_CLASSES, **LISTED_CLASSES})
# Minimum relative frequency for a word to count as common in a language.
MIN_COMMON_SHARE = 0.001

_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.int32(), "kind": pa.int8(), "entry": pa.string(), "count": pa.int64()}
)
# Kinds >= 0 index the character classes; their entries are shares quantized to _SHARE_STEPS steps.
_WORD, _ALL_WORDS = -1, -2
_SHARE_STEPS = 1000
_QUALITY_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "char_distance": pa.float64(),
        "word_distance": pa.float64(),
        "nearest_lang": pa.string(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances range from 0 (identical) to 1 (disjoint).

    Histograms of short texts are noisy, so each distance is only checked for texts that meet its
    minimum length. Its squared threshold is also raised by ``chance_allowance`` times the
    divergence expected from sampling noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.3
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50
    chance_allowance: float = 1.0


@dataclass(frozen=True)
class LanguageReference:
    lang: str
    class_shares: np.ndarray
    common_words: tuple[str, ...]
    word_shares: np.ndarray


def jensen_shannon(counts: np.ndarray, reference_probs: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each ``counts`` row to ``reference_probs``."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        entropy((observed + reference_probs) / 2)
        - (entropy(observed) + entropy(reference_probs)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


@cache
def _class_of_code_point() -> np.ndarray:
    @cache
    def get_class_index(category: str) -> int:
        names = (
            name
            for name, prefixes in CATEGORY_CLASSES.items()
            if category.startswith(prefixes)
        )
        return CHARACTER_CLASSES.index(next(names))

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(map(get_class_index, categories), np.uint8)
    for name, characters in LISTED_CLASSES.items():
        classes[list(map(ord, characters))] = CHARACTER_CLASSES.index(name)
    return classes


def _class_counts(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        str(get_binary_buffers(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    size = len(texts) * len(CHARACTER_CLASSES)
    flat_indices = np.repeat(
        np.arange(0, size, len(CHARACTER_CLASSES)), pc.utf8_length(texts).to_numpy()
    )
    flat_indices += _class_of_code_point()[code_points]
    return np.bincount(flat_indices, minlength=size).reshape(
        len(texts), len(CHARACTER_CLASSES)
    )


def _common_word_counts(words: Words, common_words: tuple[str, ...]) -> np.ndarray:
    n_texts = len(words.counts)
    n_bins = len(common_words) + 1
    bins = pc.index_in(words.vocabulary, pa.array(common_words, pa.string())).fill_null(
        len(common_words)
    )
    flat_indices = (
        offsets_to_row_indices(words.offsets) * n_bins + bins.to_numpy()[words.codes]
    )
    return np.bincount(flat_indices, minlength=n_texts * n_bins).reshape(
        n_texts, n_bins
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    keys = np.sort(
        (offsets_to_row_indices(lines.offsets) << 32 | lines.codes)[
            is_non_blank[lines.codes]
        ]
    )
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by a word trigram that repeats within that text."""
    row_indices = offsets_to_row_indices(words.offsets)
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    ngram_ids = row_indices[starts]
    for step in range(3):
        ngram_ids = factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + step]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(row_indices), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return row_sums(is_covered, words.offsets)


def _fails_base_rules(
    words: Words, n_repeated: np.ndarray, rules: QualityRules
) -> np.ndarray:
    too_repetitive = 100 * n_repeated > rules.max_repeat_percent * words.counts
    return (words.counts < rules.min_words) | too_repetitive


def _count_by_language(
    batch: pa.RecordBatch, languages: list[str], rules: QualityRules
) -> Iterator[tuple]:
    """Yield counts per language and entry kind for the texts that pass the base rules."""
    words = split_words(batch["text"])
    base_passed = ~_fails_base_rules(words, _count_repeated_words(words), rules)
    tag_indices = pc.index_in(
        batch["lang"], pa.array(languages, pa.string())
    ).fill_null(-1)
    langs = np.where(base_passed, tag_indices.to_numpy(), -1)
    class_counts = _class_counts(batch["text"])
    normalized = split_normalized_words(batch["text"])
    quantized_shares = np.round(
        _SHARE_STEPS
        * class_counts
        / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    )
    word_langs = np.repeat(langs, normalized.counts)
    for lang in np.unique(langs[langs >= 0]):
        word_counts = np.bincount(
            normalized.codes[word_langs == lang], minlength=len(normalized.vocabulary)
        )
        yield lang, _WORD, normalized.vocabulary.filter(word_counts > 0), word_counts[
            word_counts > 0
        ]
        yield lang, _ALL_WORDS, [""], [word_counts.sum()]
        for kind, shares in enumerate(quantized_shares[langs == lang].T):
            values, n_texts = np.unique(shares.astype(int), return_counts=True)
            yield lang, kind, values.astype(str), n_texts


def _sum_frequent_counts(counts: DataFrame) -> pa.Table:
    """Sum the counts, dropping rare words so the result is small enough to collect."""
    with scratch_folder(counts.sparkSession) as scratch:
        totals = counts.groupBy("lang", "kind", "entry").agg(
            F.sum("count").alias("count")
        )
        totals, kind = checkpoint(totals, scratch), col("kind")
        word_totals = totals.filter(kind == _ALL_WORDS).select(
            "lang", col("count").alias("n_words")
        )
        is_common = col("count") >= MIN_COMMON_SHARE * col("n_words")
        return (
            totals.join(broadcast(word_totals), "lang")
            .filter((kind != _WORD) | is_common)
            .toArrow()
        )


def _median(counts: dict[str, int]) -> int:
    values = sorted(counts, key=int)
    cumulative_counts = np.cumsum([counts[value] for value in values])
    return int(values[np.searchsorted(cumulative_counts, cumulative_counts[-1] / 2)])


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_common_words: int = 20,
    min_reference_words: int = 1_000,
) -> list[LanguageReference]:
    """Fit reference distributions for each ``lang`` from its documents that pass the base rules.

    Word counts are pooled across documents. Each character class uses its median per-document
    share, which is robust as long as fewer than half of the documents are low quality. Every tag
    with at least ``min_reference_words`` words gets a reference. This minimum prevents low-quality
    text with a rare tag from becoming its own reference.
    """
    lang_counts = docs.filter(col("lang").isNotNull()).groupBy("lang").count()
    languages = [
        row.lang for row in lang_counts.orderBy(desc("count"), "lang").collect()
    ]

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for lang, kind, entries, counts in _count_by_language(
                batch, languages, rules
            ):
                labels = [np.full(len(counts), label) for label in (lang, kind)]
                yield pa.record_batch([*labels, entries, counts], schema=_COUNTS_SCHEMA)

    histograms: dict[tuple[int, int], dict[str, int]] = {}
    totals = _sum_frequent_counts(
        map_batches(docs.select("lang", sanitize_text()), count_entries, _COUNTS_SCHEMA)
    )
    for row in totals.sort_by(
        [("count", "descending"), ("entry", "ascending")]
    ).to_pylist():
        histograms.setdefault((row["lang"], row["kind"]), {})[row["entry"]] = row[
            "count"
        ]
    references = []
    for lang_index, lang in enumerate(languages):
        n_words = histograms.get((lang_index, _ALL_WORDS), {}).get("", 0)
        if n_words >= max(1, min_reference_words):
            medians = np.array(
                [
                    _median(histograms[lang_index, k])
                    for k in range(len(CHARACTER_CLASSES))
                ]
            )
            common_words = tuple(histograms.get((lang_index, _WORD), ()))[
                :n_common_words
            ]
            word_counts = [histograms[lang_index, _WORD][word] for word in common_words]
            word_shares = np.array([*word_counts, n_words - sum(word_counts)]) / n_words
            references.append(
                LanguageReference(
                    lang, medians / medians.sum(), common_words, word_shares
                )
            )
    return references


def _find_nearest_reference(
    histograms: Iterator[tuple[np.ndarray, np.ndarray]],
    sample_sizes: np.ndarray,
    noise_factor: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's nearest reference index (or -1), distance and sampling noise margin."""
    nearest, distance, n_bins = (
        np.full(len(sample_sizes), default) for default in (-1, np.inf, 1)
    )
    for index, (counts, shares) in enumerate(histograms):
        candidate = jensen_shannon(counts, shares)
        is_closer = candidate < distance
        nearest[is_closer], distance[is_closer], n_bins[is_closer] = (
            index,
            candidate[is_closer],
            len(shares),
        )
    return (
        nearest,
        distance,
        noise_factor * (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1)),
    )


def _evaluate_texts(
    texts: pa.Array, references: list[LanguageReference], rules: QualityRules
) -> dict:
    words = split_words(texts)
    n_repeated = _count_repeated_words(words)
    normalized = split_normalized_words(texts)
    class_counts = _class_counts(texts)
    base_failed = _fails_base_rules(words, n_repeated, rules)
    n_chars = class_counts.sum(axis=1)

    char_histograms = (
        (class_counts, reference.class_shares) for reference in references
    )
    _, char_distance, noise_margin = _find_nearest_reference(
        char_histograms, n_chars, rules.chance_allowance
    )
    chars_compared = (n_chars >= rules.min_chars_to_compare) & bool(references)
    is_char_outlier = chars_compared & (
        char_distance**2 > rules.max_char_distance**2 + noise_margin
    )

    word_histograms = (
        (_common_word_counts(normalized, r.common_words), r.word_shares)
        for r in references
    )
    nearest, word_distance, noise_margin = _find_nearest_reference(
        word_histograms, normalized.counts, rules.chance_allowance
    )
    words_compared = (normalized.counts >= rules.min_words_to_compare) & bool(
        references
    )
    is_word_outlier = words_compared & (
        word_distance**2 > rules.max_word_distance**2 + noise_margin
    )

    data, offsets = get_binary_buffers(texts)
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS.encode()))[data]
    )
    languages = pa.array([reference.lang for reference in references], pa.string())
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return {
        "n_words": words.counts,
        "word_chars": row_sums(word_lengths, words.offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        "char_distance": pa.array(char_distance, mask=~chars_compared),
        "word_distance": pa.array(word_distance, mask=~words_compared),
        "nearest_lang": languages.take(pa.array(nearest, mask=~words_compared)),
    }


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return quality metrics and a pass/fail result for each row of ``doc_id`` and ``text``.

    A document fails the base rules if it has too few words or too many repeated words. It is
    ``kept`` if it passes them and both histograms are close enough to a reference. Null text is
    treated as empty and fails. If the text is too short or there are no references, the distance
    is null and its check is skipped. Duplicate rows and null ids each get a result, texts are never
    truncated, ties go to the earlier reference, empty input returns no rows, and other columns are
    ignored.
    """
    return map_slices(
        docs.select(document_id(), sanitize_text()),
        lambda batch: {
            "doc_id": batch["doc_id"],
            **_evaluate_texts(batch["text"], references, rules),
        },
        _QUALITY_SCHEMA,
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit references on ``docs`` and return the rows that pass ``evaluate_quality``, unchanged."""
    references = fit_references(docs, rules)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.select(["doc"]).filter(
                _evaluate_texts(batch["text"], references, rules)["kept"]
            )

    packed_docs = docs.select(struct("*").alias("doc"), sanitize_text())
    return map_batches(
        packed_docs, filter_batches, packed_docs.select("doc").schema
    ).select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and the corpus's language references."""
    docs = repartition_scan(read_input(spark, data_dir, DOCUMENTS))
    return evaluate_quality(docs, fit_references(docs))
