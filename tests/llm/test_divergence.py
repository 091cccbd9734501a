"""Differences between sources against plain sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from stockyard.llm import divergence
from stockyard.llm.divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows: list[tuple], least_docs: int, most_terms: int) -> set[tuple]:
    docs = [(lang or "", source or "", [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")])
            for lang, source, text in rows]
    result = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        spread = Counter(term for _, _, terms in own for term in set(terms))
        kept = {term for term, n in spread.items() if n >= least_docs}

        def shares(texts):
            counts = Counter(term for terms in texts for term in terms if term in kept)
            total = sum(counts.values()) + 5 * len(kept)
            return {term: 1 + 10**9 * (counts[term] + 5) // total for term in kept}, counts

        whole, _ = shares([terms for _, _, terms in own])
        groups = {source: shares([terms for _, s, terms in own if s == source]) for source in {d[1] for d in own}}
        for source, (mine, counts) in groups.items():
            pairs = {other: sum(abs(mine[t] - theirs[t]) for t in kept) for other, (theirs, _) in groups.items() if other != source}
            more = {t: mine[t] - whole[t] for t in kept if counts[t] and mine[t] > whole[t]}
            for part, values, most in (("pair", pairs, len(pairs)), ("term", more, most_terms)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:most]
                result |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return result


def test_audit_equals_plain_sums(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SEGMENT_TERMS", 8)
    draw = random.Random(6)
    words = ["".join(draw.choices("abcDEé日", k=draw.randint(1, 4))) for _ in range(60)]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["a", "a", "a", "b", "c", "", None]),
             "".join(draw.choice(words) + draw.choice([" ", "1", "\n", "-"]) for _ in range(draw.randint(0, 40))))
            for _ in range(400)]
    rows += [("en", "silent", None), ("en", "silent", "12 34"), ("xx", "a", "rare words"), ("xx", "b", ""), ("alone", "a", "x")]
    table = spark.createDataFrame([(i, *row, "own") for i, row in enumerate(rows)],
                                  "doc_id long, lang string, source string, text string, term string").repartition(5)
    found = [tuple(row) for row in audit_sources(table, least_docs=20, most_terms=7).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, 20, 7)
    assert audit_sources(table.limit(0)).count() == 0


def test_equal_subtrees_are_one_node():
    leaves = np.array([[0, 0, 0, 0, 3, 1, 0, 0], [0, 0, 3, 1, 0, 0, 0, 0]])
    _, levels, roots = divergence.grow_trees(leaves)
    assert [level.shape[1] for level in levels] == [2, 3, 2] and roots[0] != roots[1]
