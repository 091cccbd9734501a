"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from stockyard.llm.near_duplicates import connected, group_near_duplicates, in_company, pairs_apart, rare_lists
from tests.llm.samples import ODD_TEXTS, documents


def shingles(text: str | None, words_each: int) -> set:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + words_each]) for i in range(max(len(words) - words_each + 1, 1))} if words else set()


def all_pairs(texts: list[str | None], words_each: int) -> list[int]:
    sets = [shingles(text, words_each) for text in texts]
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for j in range(len(texts)):
        for i in range(j):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(texts))]


def edited(draw: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(999)}"
    return " ".join(words)


@pytest.mark.parametrize("words_each", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, words_each):
    draw = random.Random(words_each)
    texts: list[str | None] = []
    for size in (5, 12, 40, 90, 300, 700):
        for _ in range(6):
            base = [f"w{draw.randrange(3000)}" for _ in range(size)]
            texts += [edited(draw, base, draw.randint(0, 1 + size // 12)) for _ in range(draw.randint(1, 9))]
    texts += [texts[3].upper(), "of the", "of the", "Of  The\n", "of the and", *ODD_TEXTS, *ODD_TEXTS]
    draw.shuffle(texts)
    rows = group_near_duplicates(documents(spark, texts).repartition(5), words_each).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == all_pairs(texts, words_each)
    assert [row.n_shingles for row in rows] == [len(shingles(text, words_each)) for text in texts]
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_no_pair_of_long_sets_is_lost(spark):
    """Families of sets that share about four fifths, some just below it and some just above."""
    draw = random.Random(3)
    sets = []
    for size in (30, 280, 900):
        family = [draw.getrandbits(63) for _ in range(size)]
        for _ in range(12):
            own = [draw.getrandbits(63) for _ in range(draw.randint(0, size // 8))]
            sets.append(sorted(draw.sample(family, size - len(own)) + own))
    rows = [(number, len(keys), number, keys) for number, keys in enumerate(sets)]
    groups = spark.createDataFrame(rows, "a long, size_a long, label long, shingles array<long>")
    found = {frozenset(row) for row in pairs_apart(rare_lists(in_company(groups)), 80).collect()}
    similar = {frozenset((i, j)) for j, b in enumerate(sets) for i, a in enumerate(sets[:j])
               if 100 * len({*a} & {*b}) >= 80 * len({*a} | {*b})}
    assert 50 < len(similar) < 198 and similar <= found


def test_odd_rows_and_empty_table(spark):
    docs = documents(spark, ["one two three four", "one two three four"])
    docs = docs.union(docs).union(spark.sql("select null, 'one two three four', ''"))
    rows = group_near_duplicates(docs).collect()
    assert len(rows) == 5 and {row.component_id for row in rows} == {0}
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_are_followed(spark):
    chain = spark.range(30).selectExpr("(id * 7) % 31 a", "((id + 1) * 7) % 31 b")
    assert {tuple(row) for row in connected(chain).collect()} == {(i, 0) for i in range(31)}
