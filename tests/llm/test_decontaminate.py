"""Benchmark windows found in documents, against a search of every position."""

from __future__ import annotations

import random
import re

import pytest

from stockyard.llm import decontaminate
from stockyard.llm.decontaminate import find_contamination
from tests.llm.samples import documents, made_up_texts


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(text: str | None, items: list[tuple]) -> tuple:
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for k in range(max(len(item) - 9, 1) if item else 0):
            window = item[k:k + 10]
            for p in range(len(own) - len(window) + 1):
                if own[p:p + len(window)] == window:
                    hit |= set(range(p, p + len(window)))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found), bool(hit)


@pytest.mark.parametrize("slot_bits", [24, 6])
def test_hits_equal_a_search_of_every_position(spark, monkeypatch, slot_bits):
    monkeypatch.setattr(decontaminate, "LISTED_BITS", slot_bits)  # with so few, nearly every shingle seems listed
    draw = random.Random(2)
    items = [(i, " ".join(draw.choices(["the", "of", "River", "stone-cold", "école", "9"], k=draw.randint(0, 16))))
             for i in range(30)] + [(7, "niño,of;the über"), (100, None), (101, "..."), (102, "the the the")]
    texts = made_up_texts(40) + [draw.choice(made_up_texts(3)) or "" + f" {item} " * 2 for _, item in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == plain_search(text, items)
    assert any(row.contaminated for row in rows) and not all(row.contaminated for row in rows)


def test_items_without_an_id_count_as_one(spark):
    items = spark.createDataFrame([(None, "red sky at night"), (None, "calm sea"), (3, None)], "item_id long, text string")
    docs = documents(spark, ["A red sky at night, a calm sea.", "calm sea", "the sky at night"])
    rows = find_contamination(docs, items).orderBy("doc_id").collect()
    assert [(row.n_hit, row.item_ids) for row in rows] == [(6, [None]), (2, [None]), (0, [])]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["some words", None])
    assert [row.contaminated for row in find_contamination(docs, none).collect()] == [False, False]
    assert find_contamination(docs.limit(0), none).count() == 0
