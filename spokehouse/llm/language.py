"""Bayesian language identification for web pages, based on their text, markup and URL.

    P(language | page) ~ P(text | language) * P(declared tag | language) * P(language | host)

The text likelihood is naive Bayes over hashed byte trigrams. The other two factors are estimated
from the pages themselves, with each page contributing a soft vote based only on its text. Priors
are smoothed hierarchically (host, domain, top-level domain, whole crawl), so a page without
informative text falls back to the language of related pages.
"""

import html
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    zeroifnull,
)

from spokehouse.llm.arrays import (
    get_binary_buffers,
    list_array,
    map_slices,
    offsets_to_row_indices,
    slice_batches,
)
from spokehouse.llm.tables import DOCUMENTS, PAGES, sanitize_text
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import repartition_scan
from spokehouse.session import checkpoint, run_concurrently
from spokehouse.sources.snapshot import read_input
from spokehouse.tasks import map_batches

UNDETERMINED = "und"
BUCKET_BITS = 15

# Country-code TLDs whose sites are mostly in one language.
LANGUAGE_SUFFIXES = {
    "cs": "cz",
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_NON_TEXT_PATTERN = (
    r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# The last two labels of a host, or three under a suffix such as co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_LEVELS = ("suffix", "domain", "host")

_VECTOR_TYPE = pa.list_(pa.float64())
_TRIGRAM_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.int32(), "bucket": pa.int32(), "count": pa.int64()}
)
_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "declared_lang": pa.string(),
    "host": pa.string(),
}
_EVIDENCE_SCHEMA = pa.schema(
    {**_PAGE_FIELDS, "log_likelihood": _VECTOR_TYPE, "vote": _VECTOR_TYPE}
)
_PREDICTIONS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "lang": pa.string(),
        "confidence": pa.float64(),
        "text_lang": pa.string(),
        "declared_lang": pa.string(),
        "host_lang": pa.string(),
        "host": pa.string(),
    }
)


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes trigram model, where ``log_shares[l, b]`` is log P(bucket b | language l)."""

    languages: tuple[str, ...]
    log_shares: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language log-likelihoods and its trigram count.

        The sums are divided by three because each byte appears in three overlapping trigrams.
        """
        row_indices, buckets = _extract_trigrams(texts)
        sums = [
            np.bincount(row_indices, log_probs[buckets], len(texts))
            for log_probs in self.log_shares
        ]
        return np.column_stack(sums) / 3, np.bincount(row_indices, minlength=len(texts))


@dataclass(frozen=True)
class FusionConfig:
    """Prior confidence in each signal, before it is updated with crawl statistics.

    ``smoothing`` is the pseudo-count, in pages, given to the parent level's prior. A page with
    ``half_vote_trigrams`` trigrams has a vote weight of 0.5, which approaches 1 for longer pages.
    """

    smoothing: float = 10.0
    declared_accuracy: float = 0.9
    country_accuracy: float = 0.8
    half_vote_trigrams: int = 20


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each trigram centred on a letter.

    ASCII characters other than letters are treated as spaces.
    """
    data, offsets = get_binary_buffers(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    padded = np.insert(data * is_letter, offsets, 0).astype(np.uint32)
    centre_is_letter = padded[1:-1] > 0
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[centre_is_letter]
    return offsets_to_row_indices(offsets)[is_letter], trigrams * np.uint32(
        0x9E3779B1
    ) >> (32 - BUCKET_BITS)


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model on ``text`` labelled by ``lang``, for any number of languages.

    Rows without a label or text contribute no counts. If no rows are labelled, the model's only
    language is ``und``.
    """
    labelled_docs = docs.filter(col("lang").isNotNull())
    lang_rows = labelled_docs.select("lang").distinct().collect()
    languages = tuple(sorted(row.lang for row in lang_rows)) or (UNDETERMINED,)
    shape = (len(languages), 1 << BUCKET_BITS)

    def count_trigrams(batch: pa.RecordBatch) -> dict:
        """Return sparse counts so that task memory does not grow with the number of languages."""
        langs = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        row_indices, buckets = _extract_trigrams(batch["text"])
        flat_indices, counts = pc.value_counts(
            (langs << BUCKET_BITS)[row_indices] + buckets
        ).flatten()
        return dict(
            zip(
                _TRIGRAM_COUNTS_SCHEMA.names,
                [*np.divmod(flat_indices.to_numpy(), shape[1]), counts],
            )
        )

    totals = (
        map_slices(
            labelled_docs.select("lang", sanitize_text()),
            count_trigrams,
            _TRIGRAM_COUNTS_SCHEMA,
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts[totals["lang"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    # Use one probability floor for all languages so unseen trigrams don't favour low-resource ones.
    for row in counts:
        row[:] = np.log(0.99 * (row / max(row.sum(), 1)) + 0.01 / shape[1])
    return TextModel(languages, counts.astype(np.float32))


def extract_visible_text(markup: pa.Array) -> pa.Array:
    """Strip tags, comments, scripts and styles from HTML, and unescape entities."""
    stripped = pc.replace_substring_regex(markup, _NON_TEXT_PATTERN, " ")
    return pa.array([html.unescape(text) for text in stripped.to_pylist()], pa.string())


def _extract_first_group(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _smooth_votes(
    votes: np.ndarray, prior: np.ndarray, pseudo_count: float
) -> np.ndarray:
    return (votes + pseudo_count * prior) / (
        votes.sum(axis=-1, keepdims=True) + pseudo_count
    )


def _page_evidence(
    pages: DataFrame, model: TextModel, config: FusionConfig
) -> DataFrame:
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def score_text(batch: pa.RecordBatch) -> dict:
        log_likelihoods, n_trigrams = broadcast_model.value.log_likelihoods(
            extract_visible_text(batch["html"])
        )
        weights = n_trigrams / (n_trigrams + config.half_vote_trigrams)
        votes = _softmax(log_likelihoods) * weights[:, None]
        offsets = np.arange(len(batch) + 1) * votes.shape[1]
        return {name: batch[name] for name in _PAGE_FIELDS} | {
            "log_likelihood": list_array(log_likelihoods.ravel(), offsets),
            "vote": list_array(votes.ravel(), offsets),
        }

    declared_lang = coalesce(
        *(
            _extract_first_group(col("html"), pattern)
            for pattern in _LANG_DECLARATION_PATTERNS
        )
    )
    parsed_pages = pages.select(
        col("page_id").cast("long"),
        lower(declared_lang).alias("declared_lang"),
        _extract_first_group(lower("url"), _HOST_PATTERN).alias("host"),
        sanitize_text("html"),
    )
    return map_slices(parsed_pages, score_text, _EVIDENCE_SCHEMA, "html").withColumns(
        {
            "domain": coalesce(
                _extract_first_group(col("host"), _DOMAIN_PATTERN), "host"
            ),
            "suffix": substring_index("host", ".", -1),
        }
    )


def identify_languages(
    pages: DataFrame, model: TextModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Predict the most probable ``lang`` for each row of ``page_id``, ``url`` and ``html``.

    ``confidence`` is the posterior probability. ``text_lang``, ``declared_lang`` and ``host_lang``
    are the predictions of the individual signals. Missing signals are ignored: null or empty HTML,
    a tag unknown to the model, or a URL without a host. A page with no signals gets the crawl's
    most common language. A page's own vote is excluded from its host prior, and ties are broken
    alphabetically. Duplicate rows and null ids each get a prediction, pages are never truncated,
    empty input returns no rows, and other columns are ignored.
    """
    languages = pa.array(model.languages)
    n_langs = len(model.languages)
    evidence = checkpoint(_page_evidence(pages, model, config))
    vote_sums = array(
        *(F.sum(col("vote")[lang_index]) for lang_index in range(n_langs))
    )

    # Entry [l, d] sums the votes for language l among pages that declare d. The last column is for
    # missing or unknown tags.
    tag_position = array_position(lit(list(model.languages)), col("declared_lang"))
    votes_by_tag = np.zeros((n_langs, n_langs + 1))
    for position, sums in (
        evidence.groupBy(zeroifnull(tag_position)).agg(vote_sums).collect()
    ):
        votes_by_tag[:, position - 1] = sums
    crawl_prior = _smooth_votes(
        votes_by_tag.sum(axis=1), np.full(n_langs, 1 / n_langs), config.smoothing
    )
    tag_prior = (
        config.declared_accuracy * np.eye(n_langs)
        + (1 - config.declared_accuracy) / n_langs
    )
    tag_likelihood = np.vstack(
        [
            _smooth_votes(votes_by_tag[:, :n_langs], tag_prior, config.smoothing).T,
            np.ones(n_langs),
        ]
    )

    country_priors = {
        suffix: config.country_accuracy * np.eye(n_langs)[lang_index]
        + (1 - config.country_accuracy) * crawl_prior
        for lang_index, lang in enumerate(model.languages)
        for suffix in LANGUAGE_SUFFIXES.get(lang, "").split()
    }
    suffix_priors = np.array([*country_priors.values(), crawl_prior])

    def lookup_indices(values: pa.Array, keys: pa.Array) -> np.ndarray:
        return pc.index_in(values, keys).fill_null(len(keys)).to_numpy()

    def to_matrix(vectors: pa.Array) -> np.ndarray:
        return (
            vectors.fill_null([0.0] * n_langs).flatten().to_numpy().reshape(-1, n_langs)
        )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_log_likelihood = to_matrix(batch["log_likelihood"])
            page_vote = to_matrix(batch["vote"])
            prior = suffix_priors[
                lookup_indices(
                    batch["suffix"], pa.array(list(country_priors), pa.string())
                )
            ]
            # Subtract each child level's votes from its parent's to avoid double counting.
            votes_by_level = [
                *(to_matrix(batch[f"{level}_votes"]) for level in _LEVELS),
                page_vote,
            ]
            for parent_votes, child_votes in zip(votes_by_level, votes_by_level[1:]):
                prior = _smooth_votes(
                    np.maximum(parent_votes - child_votes, 0), prior, config.smoothing
                )
            page_tag_likelihood = tag_likelihood[
                lookup_indices(batch["declared_lang"], languages)
            ]
            posterior = _softmax(
                text_log_likelihood + np.log(page_tag_likelihood) + np.log(prior)
            )
            text_lang_indices = pa.array(
                text_log_likelihood.argmax(axis=1), mask=page_vote.sum(axis=1) == 0
            )
            columns = {name: batch[name] for name in _PAGE_FIELDS} | {
                "lang": languages.take(posterior.argmax(axis=1)),
                "confidence": posterior.max(axis=1),
                "text_lang": languages.take(text_lang_indices),
                "host_lang": languages.take(prior.argmax(axis=1)),
            }
            yield pa.RecordBatch.from_pydict(columns, _PREDICTIONS_SCHEMA)

    def aggregate_votes(level: str) -> DataFrame:
        return broadcast_if_small(
            evidence.groupBy(level).agg(vote_sums.alias(f"{level}_votes"))
        )

    enriched = evidence
    for level, level_votes in zip(
        _LEVELS, run_concurrently(pages.sparkSession, aggregate_votes, _LEVELS)
    ):
        enriched = enriched.join(level_votes, level, "left")
    return map_batches(enriched, predict_batches, _PREDICTIONS_SCHEMA)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a text model on the documents and use it to identify the language of every page."""
    model = fit_text_model(repartition_scan(read_input(spark, data_dir, DOCUMENTS)))
    return identify_languages(
        repartition_scan(read_input(spark, data_dir, PAGES)), model
    )
