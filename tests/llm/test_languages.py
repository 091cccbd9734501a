"""Page languages from text, markup and address."""

from __future__ import annotations

from stockyard.llm.languages import fit_text_model, identify_languages

ENGLISH = "the river and the stone were there when they went through the town "
GERMAN = "der fluss und die steine waren schon da als sie durch die stadt gingen "


def text_model(spark):
    return fit_text_model(spark.createDataFrame(
        [("en", ENGLISH * 9), ("de", GERMAN * 9), (None, "x"), ("en", None)], "lang string, text string"))


def test_text_decides_when_there_is_enough_and_evidence_when_there_is_none(spark):
    pages = [(i, f"https://a.example.de/{i}", f'<html lang="de"><p>{GERMAN}</p>') for i in range(30)]
    pages += [(100 + i, f"http://b.example.com/{i}", f"<html lang='en'><p>{ENGLISH}") for i in range(60)]
    pages += [(200, "https://a.example.de/x", '<html lang="de"></html>'),  # only address and markup speak
              (201, "https://a.example.de/y", f"<html lang='de'><script>{GERMAN}</script>{ENGLISH * 5}"),
              (202, None, None), (202, None, None), (203, "not an address", "")]
    found = identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), text_model(spark))
    rows = found.collect()
    assert len(rows) == len(pages)
    lang = {row.page_id: row.lang for row in rows}
    assert {lang[i] for i in range(30)} == {"de"} and {lang[100 + i] for i in range(60)} == {"en"}
    assert (lang[200], lang[201], lang[202], lang[203]) == ("de", "en", "en", "en")


def test_a_page_is_no_evidence_for_itself(spark):
    """An address and a markup language that no other page has leave the page's text to speak alone."""
    mixed = f"{ENGLISH[:9]} {GERMAN[:9]}"
    pages = [(i, "http://b.example.com/", f"<html lang='en'><p>{ENGLISH}") for i in range(5)]
    pages += [(10, None, f"<html><p>{mixed}"), (11, "http://www.lonely.zone/", f"<html lang='xx'><p>{mixed}")]
    found = identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), text_model(spark))
    rows = {row.page_id: row for row in found.collect()}
    assert rows[10].lang == rows[11].lang and abs(rows[10].probability - rows[11].probability) < 1e-9


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    trained = identify_languages(none, text_model(spark))
    assert trained.count() == 0
    untrained = fit_text_model(spark.createDataFrame([], "lang string, text string"))
    page = spark.createDataFrame([(1, None, "text")], "page_id long, url string, html string")
    found = identify_languages(page, untrained)
    assert found.first().lang is None and found.dtypes == trained.dtypes
