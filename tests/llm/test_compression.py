"""Tests for the compression classifier on held-out labels and edge cases."""

import zlib

import numpy as np
import pytest

from spokehouse.llm.compression import (
    fit_classifier,
    fit_logistic,
    quality_scores,
    score_documents,
)
from tests.llm.support import (
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, collect_dicts, sample_dir, collect_tuples


def make_labels_df(spark, rows):
    return frame(spark, "doc_id long, label int", rows)


def test_held_out_scores_are_accurate_and_calibrated(spark):
    scores = {
        row["doc_id"]: row
        for row in collect_dicts(quality_scores(spark, sample_dir("sf0.01")))
    }
    assert len(scores) == len(read_sample_rows("documents", "doc_id"))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    labels = read_sample_rows("labels", "doc_id", "quality")
    held_out = [
        (scores[n]["score"], quality) for n, quality in labels if scores[n]["held_out"]
    ]
    y_score, y_true = np.array(held_out).T
    assert np.mean((y_score >= 0.5) == y_true) >= 0.93
    assert np.mean(y_score[y_true == 1][:, None] > y_score[y_true == 0]) >= 0.95
    assert np.mean((y_score - y_true) ** 2) < 0.5 * y_true.var()


def test_calibration_recovers_known_logistic_coefficients():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(0.02, 0.05, 20_000)
    is_good = rng.random(len(raw_scores)) < 1 / (1 + np.exp(-(40 * raw_scores + 1)))
    assert fit_logistic(raw_scores, is_good) == pytest.approx((40, 1), rel=0.1)


def test_edge_case_scores_depend_only_on_full_text(spark):
    rows = [(n, prose(n) if n % 2 else prose(n).upper()) for n in range(60)]
    invalid_labels = [
        (60, None),
        (61, 0),
        (61, 1),
        (None, 1),
        (62, 7),
        (1, 1),
        (99, 0),
        (63, 1),
    ]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(60)] + invalid_labels)
    model = fit_classifier(
        with_conflicting_columns(make_documents_df(spark, [*rows, (63, None)])),
        labels_df,
    )

    good_text = prose(70)
    long_bad_text = f"{prose(71, 500)} {prose(72, 400_000).upper()}"
    edge_cases = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, None),
        (3, ""),
        (4, long_bad_text),
    ]
    actual = collect_tuples(
        score_documents(
            with_conflicting_columns(make_documents_df(spark, edge_cases)), model
        )
    )
    assert [row[0] for row in actual] == [row[0] for row in edge_cases]
    scores = [row[1] for row in actual]
    assert scores[0] == scores[1] == scores[2] > 0.8 > 0.2 > scores[5]
    assert scores[3] == scores[4] == model.probability(np.zeros(1))[0]


def test_training_sample_is_bounded(spark):
    docs_df = make_documents_df(spark, [(n, prose(n, 1000)) for n in range(20)])
    labels_df = make_labels_df(spark, [(n, 1) for n in range(20)])
    model = fit_classifier(docs_df, labels_df, max_examples=4, max_training_bytes=2048)
    assert 0 < len(model.good_dictionary) <= 2048 and model.bad_dictionary == b""
    assert model.probability(np.zeros(1))[0] == pytest.approx(3 / 4)


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_classifier(make_documents_df(spark, []), make_labels_df(spark, []))
    assert_rows(
        score_documents(make_documents_df(spark, [(1, prose(1))]), model),
        [(1, 0.5, 0.0)],
    )
    assert score_documents(make_documents_df(spark, []), model).count() == 0
