"""Tests for language identification on held-out pages, and for each signal on synthetic pages."""

import re

import pyarrow as pa
import pytest

from spokehouse.llm.language import (
    fit_text_model,
    identify_languages,
    page_languages,
    extract_visible_text,
)
from spokehouse.llm.tables import PAGES
from tests.llm.support import (
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, collect_dicts, sample_dir

ENGLISH_TEXT = (
    "the weather is fine and we shall walk through the woods with them this evening"
)
GERMAN_TEXT = (
    "das wetter ist schön und wir gehen heute abend mit ihnen durch den wald spazieren"
)
CRAWL_PAGES = [
    *(
        (n, f"https://news.example.com/{n}", f"<html lang=en><p>{ENGLISH_TEXT}")
        for n in range(60)
    ),
    *(
        (n, f"https://www.beispiel.com/{n}", f"<html lang=de><p>{GERMAN_TEXT}")
        for n in range(60, 100)
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH_TEXT, "en"),
        (2, GERMAN_TEXT, "de"),
        (3, None, "de"),
        (4, "untagged", None),
    ]
    return fit_text_model(make_documents_df(spark, rows))


def identify_page_languages(spark, model, pages: list[tuple]) -> dict:
    predictions_df = identify_languages(frame(spark, PAGES, pages), model)
    return {row["page_id"]: row for row in collect_dicts(predictions_df)}


def test_identifies_held_out_pages_without_lang_attributes(spark):
    pages = read_sample_rows("pages", *PAGES.columns)
    held_out_ids = {int(re.search(r"/(\d+)", url)[1]) for _, url, _ in pages}
    docs = read_sample_rows("documents", "doc_id", "text", "lang")
    training_rows = [row for row in docs if row[0] not in held_out_ids]
    untagged_pages = [
        (n, url, re.sub(r' lang="\w+"', "", markup)) for n, url, markup in pages
    ]
    predictions = identify_page_languages(
        spark, fit_text_model(make_documents_df(spark, training_rows)), untagged_pages
    )
    is_correct = [
        f'lang="{predictions[n]["lang"]}"' in markup for n, _, markup in pages
    ]
    assert sum(is_correct) >= 0.93 * len(pages)
    combined_predictions = collect_dicts(page_languages(spark, sample_dir("sf0.01")))
    assert sum(
        row["lang"] == row["declared_lang"] for row in combined_predictions
    ) >= sum(is_correct)


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    cases = {
        "text over tag and host": (
            "https://news.example.com/x",
            f"<html lang=en>{GERMAN_TEXT}",
            "de",
        ),
        "tag": ("https://new.example.net/", "<HTML xml:lang='DE-at'><p>12", "de"),
        "meta tag": (None, '<meta content="de" http-equiv="Content-Language">', "de"),
        "host": ("HTTP://user@WWW.beispiel.com:80/x", "<img>", "de"),
        "domain": ("https://shop.beispiel.com/", "", "de"),
        "suffix": ("https://unbekannt.at/", None, "de"),
        "crawl": ("not an address", "<html lang=zz>", "en"),
    }
    pages = [(-n, url, markup) for n, (url, markup, _) in enumerate(cases.values(), 1)]
    predictions = identify_page_languages(spark, model, CRAWL_PAGES + pages)
    assert {name: predictions[-n]["lang"] for n, name in enumerate(cases, 1)} == {
        name: lang for name, (_, _, lang) in cases.items()
    }
    assert predictions[-4]["text_lang"] is None and predictions[-1]["host_lang"] == "en"


def test_lang_tag_shared_by_all_pages_gives_low_confidence(spark, model):
    same_tag_pages = [
        (n, url, markup.replace("lang=de", "lang=en")) for n, url, markup in CRAWL_PAGES
    ]
    page = (-1, None, "<html lang=en>")
    reliable, unreliable = (
        identify_page_languages(spark, model, [*pages, page])[-1]
        for pages in (CRAWL_PAGES, same_tag_pages)
    )
    assert reliable["confidence"] > 0.95 > 0.7 > unreliable["confidence"]


def test_learns_rare_language_among_hundreds(spark):
    # The numbered language tags are synthetic.
    rows = [
        *((n, ENGLISH_TEXT, f"x{n // 2}") for n in range(420)),
        (420, GERMAN_TEXT, "de"),
    ]
    model = fit_text_model(make_documents_df(spark, rows))
    assert len(model.languages) == 211
    prediction = identify_page_languages(
        spark, model, [(1, None, f"<html lang=de>{GERMAN_TEXT}")]
    )[1]
    assert (prediction["lang"], prediction["text_lang"]) == ("de", "de")


def test_extracts_only_visible_text():
    markup = (
        "<style>p{}</style><script>'</p>'</script><!-- no --><p id=x>a &amp; b < c</p>"
    )
    assert extract_visible_text(pa.array([markup]))[0].as_py().split() == [
        "a",
        "&",
        "b",
        "<",
        "c",
    ]


def test_predicts_language_for_every_edge_case_row(spark, model):
    long_text = f"{ENGLISH_TEXT} {GERMAN_TEXT * 40_000}"
    rows = [
        (None, None, GERMAN_TEXT),
        (1, "", ENGLISH_TEXT),
        (1, "", ENGLISH_TEXT),
        (2, None, long_text),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(frame(spark, PAGES, rows)), model
    )
    assert_rows(
        predictions_df.select("page_id", "lang"),
        [(None, "de"), (1, "en"), (1, "en"), (2, "de")],
    )
    tied_prediction = identify_page_languages(spark, model, [(1, None, None)])[1]
    assert (tied_prediction["lang"], tied_prediction["confidence"]) == ("de", 0.5)


def test_handles_empty_pages_or_training_set(spark, model):
    assert identify_page_languages(spark, model, []) == {}
    assert (
        identify_page_languages(
            spark, fit_text_model(make_documents_df(spark, [])), CRAWL_PAGES[:1]
        )[0]["lang"]
        == "und"
    )
