import tracemalloc

import numpy as np
import pytest

from tests.llm.support import (
    TextGenerator,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows
from wickline.llm.language import LanguageModel, fit_language_model, identify_languages
from wickline.llm.queries import read_table

ALPHABETS = {"de": "abcdefgh", "en": "ijklmnop", "fr": "qrstuvwé"}


@pytest.fixture(scope="module")
def model(spark):
    gen = TextGenerator(0)
    docs = [
        (n, gen.text(2000, ALPHABETS[lang]), lang) for n, lang in enumerate(ALPHABETS)
    ]
    docs += [(7, None, "xx"), (8, "no language", None), (None, "", "de")]
    return fit_language_model(with_conflicting_columns(table(spark, "documents", docs)))


def test_identifies_language_of_held_out_documents(spark, data_dir):
    train_docs = read_table(spark, data_dir, "documents").where("doc_id < 500")
    fitted_model = fit_language_model(train_docs, sample_size=300)
    held_out = [
        doc for doc in read_table_rows(data_dir, "documents") if doc["doc_id"] >= 500
    ]
    pages = table(
        spark, "pages", [(doc["doc_id"], None, doc["text"]) for doc in held_out]
    )
    predictions = dict(
        identify_languages(pages, fitted_model).select("page_id", "language").collect()
    )
    assert (
        np.mean([predictions[doc["doc_id"]] == doc["lang"] for doc in held_out]) >= 0.97
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, at_scale
):
    gen = TextGenerator(1)

    def make_html(language, declared=None):
        text = gen.text(60, ALPHABETS[language]) if language else ""
        opening_tag = f"<HTML class=x LANG='{declared}-XX'>" if declared else "<html>"
        return f"{opening_tag}<script>{gen.text(200, ALPHABETS['en'])}</script><p>{text}</p>"

    crawl = [(f"http://site{n}.com/", make_html("en", "en")) for n in range(120)]
    crawl += [(f"http://seite{n}.de/", make_html("de", "de")) for n in range(30)]
    crawl += [("http://www.journal.com/", make_html("fr", "fr")) for _ in range(30)]
    crawl += [("http://berlin.journal.com/", make_html("de")) for _ in range(15)]
    cases = [
        ("http://www.journal.com/", make_html("de", "fr"), "de"),
        ("http://new.org/", make_html(None, "fr"), "fr"),
        ("http://NEU.DE:80/", make_html(None), "de"),
        ("http://www.journal.com/", None, "fr"),
        ("http://new.journal.com/", "", "fr"),
        (None, None, "en"),
        (
            "nonsense",
            "<script>" * 10_000 + "</script>" + gen.text(50_000, ALPHABETS["fr"]),
            "fr",
        ),
    ]
    rows = [(None, *page) for page in crawl] + [
        (n, *case[:2]) for n, case in enumerate(cases)
    ]
    result = collect_rows(
        identify_languages(with_conflicting_columns(table(spark, "pages", rows)), model)
    )
    by_id = {row["page_id"]: row for row in result}
    assert len(result) == len(rows)
    assert [by_id[n]["language"] for n in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert (by_id[0]["declared"], by_id[1]["text_language"]) == ("fr", None)
    assert by_id[5]["confidence"] == pytest.approx((120 + 1) / (197 + 3))


def test_ties_resolve_to_first_language(spark, model):
    (row,) = identify_languages(
        table(spark, "pages", [(1, None, None)]), model
    ).collect()
    assert model.languages == ("de", "en", "fr")
    assert (row.language, row.confidence) == ("de", pytest.approx(1 / 3))


def test_long_text_is_fully_scored_in_bounded_memory_with_many_languages():
    ranks = np.arange(200, dtype=np.float32)
    large_model = LanguageModel(tuple(map(str, ranks)), np.tile(-ranks, (1 << 16, 1)))
    tracemalloc.start()
    scores = large_model.evidence("a" * 1_000_000)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert scores == pytest.approx(-1000 * ranks)
    assert peak_bytes < 64 << 20
