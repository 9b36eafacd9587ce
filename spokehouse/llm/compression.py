"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. The only feature is the number of bytes
that the good dictionary saves over the bad one, per byte of text. Texts are compressed in short
chunks, because the compressor quickly adapts to a long text and stops using its dictionary.
Logistic regression, fitted on examples held out from both dictionaries, maps the savings to a
probability.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, row_number, xxhash64

from spokehouse.llm.arrays import map_slices
from spokehouse.llm.tables import DOCUMENTS, LABELS, document_id, sanitize_text
from spokehouse.operators.rows import repartition_scan, union_by_name
from spokehouse.session import checkpoint, scratch_folder
from spokehouse.sources.snapshot import read_input

BAD, GOOD = 0, 1
CHUNK_BYTES = 1024
LEVEL = 3

_CHUNKS_SCHEMA = pa.schema({"label": pa.int32(), "chunk": pa.binary()})
_EVIDENCE_SCHEMA = pa.schema({"label": pa.int32(), "saving": pa.float64()})
_SCORES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "score": pa.float64(), "saving": pa.float64()}
)


def _split_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _logistic(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


@dataclass(frozen=True)
class CompressionClassifier:
    bad_dictionary: bytes
    good_dictionary: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved by the good dictionary over the bad one, per byte of text."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
            ).compress
            for dictionary in (self.bad_dictionary, self.good_dictionary)
        )

        def compute_saving(text: bytes) -> float:
            saved_bytes = sum(
                len(compress_bad(chunk)) - len(compress_good(chunk))
                for chunk in _split_chunks(text)
            )
            return saved_bytes / max(len(text), 1)

        return np.array(
            [compute_saving(text) for text in texts.cast(pa.large_binary()).to_pylist()]
        )

    def probability(self, savings: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * savings + self.intercept)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=8, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def fit_logistic(savings: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling, smoothing the targets so both stay finite."""
    if not len(savings):
        return 0.0, 0.0
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    mean = savings.mean()
    std = max(savings.std(), 1e-6)
    features = np.column_stack([(savings - mean) / std, np.ones(len(savings))])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        ).sum()

    weights = np.zeros(2)
    for _ in range(100):
        probs = _logistic(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - targets))
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0] / std), float(weights[1] - weights[0] * mean / std)


def _sample_per_label(rows: DataFrame, n: int, *key_cols: str) -> DataFrame:
    """Deterministically sample up to ``n`` rows per label by hashing ``key_cols``."""
    hash_order = [xxhash64(*key_cols), *key_cols]
    return union_by_name(
        *(
            rows.filter(col("label") == label).orderBy(*hash_order).limit(n)
            for label in (BAD, GOOD)
        )
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_training_bytes: int = 8 << 20,
    dictionary_bytes: int = 64 << 10,
) -> CompressionClassifier:
    """Train on the documents whose ``doc_id`` has a ``label`` of 1 (good) or 0 (bad).

    At most ``max_examples`` ids are sampled. For each label, half train its dictionary, using at
    most ``max_training_bytes`` of chunks sampled from anywhere in their texts, and half calibrate
    the score. Null and conflicting labels are ignored. With no examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("label").isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    hash_order = [xxhash64("doc_id"), "doc_id"]
    row_num = row_number().over(Window.partitionBy("label").orderBy(*hash_order))
    sampled_labels = (
        valid_labels.orderBy(*hash_order)
        .limit(max_examples)
        .withColumn("trains", row_num % 2 == 1)
    )

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        chunks_per_doc = [
            _split_chunks(text)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        label = np.repeat(
            batch["label"].to_numpy(), [len(chunks) for chunks in chunks_per_doc]
        )
        return {
            "label": label,
            "chunk": [chunk for chunks in chunks_per_doc for chunk in chunks],
        }

    with scratch_folder(docs.sparkSession) as scratch_dir:
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = checkpoint(
            labelled_docs.select("label", "trains", sanitize_text()), scratch_dir
        )
        chunks = map_slices(examples.filter("trains"), chunk_batch, _CHUNKS_SCHEMA)
        sampled_chunks = _sample_per_label(
            chunks, max_training_bytes // CHUNK_BYTES, "chunk"
        ).collect()
        samples_by_label = (
            [row.chunk for row in sampled_chunks if row.label == label]
            for label in (BAD, GOOD)
        )
        model = CompressionClassifier(
            *(train_dictionary(s, dictionary_bytes) for s in samples_by_label)
        )
        savings = map_slices(
            examples.filter(~col("trains")),
            lambda batch: {
                "label": batch["label"],
                "saving": model.savings(batch["text"]),
            },
            _EVIDENCE_SCHEMA,
        )
        calibration_set = (
            savings.orderBy(xxhash64("saving"), "label").limit(max_examples).toArrow()
        )
    slope, intercept = fit_logistic(
        calibration_set["saving"].to_numpy(),
        calibration_set["label"].to_numpy() == GOOD,
    )
    return replace(model, slope=slope, intercept=intercept)


def score_documents(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """Compute a ``score``, the probability of being good, for each row of ``doc_id`` and ``text``.

    The score uses the full text and nothing else. Null or empty text has zero savings and gets the
    baseline score, as does a tie between the dictionaries. Duplicate rows and null ids are each
    scored, empty input produces no rows, and other columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        savings = model.savings(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "score": model.probability(savings),
            "saving": savings,
        }

    return map_slices(
        docs.select(document_id(), sanitize_text()), score_batch, _SCORES_SCHEMA
    )


def is_held_out() -> Column:
    """Flag a deterministic third of the ids as the holdout set for evaluating the classifier."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels, then score every document for quality."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    labels = read_input(spark, data_dir, LABELS).withColumnRenamed("quality", "label")
    model = fit_classifier(docs, labels.filter(~is_held_out()))
    return score_documents(repartition_scan(docs), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "saving",
    )
