"""Tests for the quality rules against a reference implementation, labels and edge cases."""

import re
from collections import Counter

import numpy as np
import pytest

from spokehouse.llm.divergence import (
    QualityRules,
    fit_references,
    jensen_shannon,
    evaluate_quality,
    filter_by_quality,
    quality_verdicts,
)
from tests.llm.support import (
    FUNCTION_WORDS,
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_dicts, sample_dir, collect_tuples


def compute_reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        make_documents_df(spark, [(n, prose(n), "xx") for n in range(30)])
    )


def test_jensen_shannon_is_zero_for_equal_and_one_for_disjoint_distributions():
    distances = jensen_shannon(np.array([[7, 0], [0, 7], [3, 3]]), np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_sample_metrics_match_reference_and_predictions_match_labels(spark):
    results = {
        row[0]: row
        for row in collect_tuples(quality_verdicts(spark, sample_dir("sf0.01")))
    }
    texts = dict(read_sample_rows("documents", "doc_id", "text"))
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == {
        doc_id: compute_reference_metrics(text) for doc_id, text in texts.items()
    }
    labels = read_sample_rows("labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, results[doc_id][7])
        for doc_id, label in labels
        if not results[doc_id][6]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_char_and_word_distances_reject_different_low_quality_texts(spark, references):
    clean_text = prose(100, 300)
    keywords = " ".join(
        word for word in clean_text.split() if word not in FUNCTION_WORDS
    )
    texts = [clean_text, clean_text.upper(), clean_text.replace(" ", "### "), keywords]
    actual = collect_dicts(
        evaluate_quality(make_documents_df(spark, list(enumerate(texts))), references)
    )
    assert [row["kept"] for row in actual] == [True, False, False, False]
    assert [row["char_distance"] > 0.2 for row in actual] == [False, True, True, False]
    assert [row["word_distance"] > 0.3 for row in actual] == [False, False, False, True]
    assert actual[0]["nearest_lang"] == "xx" and not any(
        row["base_failed"] for row in actual
    )


def test_skips_distance_checks_for_short_text(spark, references):
    docs_df = make_documents_df(spark, [(1, "ONLY $$$ FIVE ### WORDS")])
    (row,) = collect_dicts(
        evaluate_quality(docs_df, references, QualityRules(min_words=3))
    )
    assert (row["kept"], row["char_distance"], row["word_distance"]) == (
        True,
        None,
        None,
    )


def test_computes_metrics_for_every_edge_case_row(spark, references):
    texts = [None, "", " \t\n \n \n", "a\u00a0b c\vd\x1ce", "x y\nx y\r\nx y\n\n"]
    texts += ["a a a a", "😀 <>"]
    rows = [*enumerate(texts), (None, prose(1)), (9, prose(2)), (9, prose(2))]
    rows.append((10, prose(3, 400_000)))
    actual = collect_tuples(
        evaluate_quality(
            with_conflicting_columns(make_documents_df(spark, rows)), references
        )
    )
    assert Counter(row[:7] for row in actual) == Counter(
        (n, *compute_reference_metrics(t)) for n, t in rows
    )
    assert Counter(row[0] for row in actual if row[7]) == {None: 1, 9: 2, 10: 1}


def test_filter_preserves_clean_rows_and_excludes_bad_text_from_references(spark):
    clean_rows = [
        (n % 20 or None, prose(n), "xx" if n % 5 else None) for n in range(30)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, (40, prose(40).upper(), "yy"), (41,)])
    )
    assert_rows(
        filter_by_quality(docs_df),
        collect_tuples(with_conflicting_columns(make_documents_df(spark, clean_rows))),
    )


def test_fits_reference_for_rare_language_among_hundreds(spark):
    # The language tags are synthetic; the rare language is simulated by reversing generated text.
    rare_lang_rows = [(510, prose(510)[::-1], "zz")]
    docs_df = make_documents_df(
        spark, [(n, prose(n), f"x{n}") for n in range(510)] + rare_lang_rows
    )
    references = fit_references(docs_df, min_reference_words=100)
    (row,) = collect_dicts(
        evaluate_quality(make_documents_df(spark, rare_lang_rows), references)
    )
    assert (len(references), row["nearest_lang"], row["kept"]) == (511, "zz", True)


def test_applies_only_base_rules_without_references(spark):
    assert filter_by_quality(make_documents_df(spark, [])).count() == 0
    docs_df = make_documents_df(spark, [(1, prose(1).upper()), (2, "short")])
    assert_rows(filter_by_quality(docs_df).select("doc_id"), [(1,)])
