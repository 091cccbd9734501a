"""Removed bytes against a dictionary of every window's first place."""

from __future__ import annotations

import random

from stockyard.llm.repeats import LENGTH, remove_repeats
from tests.llm.samples import documents, made_up_texts


def plain_removal(texts: list[str | None]) -> dict[int, bytes]:
    """What is left of the documents that repeat something."""
    seen, left = set(), {}
    for number, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - LENGTH + 1):
            window = data[start:start + LENGTH]
            if window in seen:
                gone[start:start + LENGTH] = b"x" * LENGTH
            seen.add(window)
        if any(gone):
            left[number] = bytes(byte for byte, cut in zip(data, gone) if not cut)
    return left


def test_removal_equals_a_search_of_every_window(spark):
    draw = random.Random(4)

    def prose(n: int) -> str:
        return "".join(draw.choices("abcdé fgh", k=n))

    passages = [prose(n) for n in (40, 99, 100, 101, 140, 260, 700)]
    texts: list[str | None] = [
        "".join(draw.choice([prose(draw.randint(1, 150)), draw.choice(passages)[draw.randint(0, 30):]])
                for _ in range(draw.randint(1, 9))) for _ in range(150)]
    texts += made_up_texts(60) + [texts[5], texts[5], "ab" * 300, "y" * 100, "y" * 101, "é" * 60]
    rows = remove_repeats(documents(spark, texts).repartition(6)).collect()
    assert {row.doc_id: bytes(row.kept_bytes) for row in rows} == plain_removal(texts)
    for row in rows:
        spans = [tuple(span) for span in row.removed]
        assert all(end < start for (_, end), (start, _) in zip(spans, spans[1:]))


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark, ["z" * 50 + "0123456789" * 12])
    assert remove_repeats(docs.limit(0)).count() == 0
    nameless = docs.selectExpr("cast(null as long) doc_id", "text", "n_words")
    rows = remove_repeats(docs.union(nameless)).collect()
    assert {row.doc_id for row in rows} == {0, None}  # the ten digits repeat in the document itself
