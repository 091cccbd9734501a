"""Corpus counts against plain ones, the recursion against all walks, and scores on held-out texts."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from stockyard.llm import hidden_markov as hm
from tests.llm.samples import documents, made_up_texts

GERMAN = ["Der", "und", "Steine", "gingen", "durch", "die", "Stadt", "wieder", "schon", "Türen"]


def small_model() -> hm.Model:
    random = np.random.default_rng(3)
    return hm.Model(random.random(hm.STATES), random.random((hm.STATES, hm.STATES)), random.random((hm.KINDS, hm.STATES)))


def test_recursion_sums_over_all_walks():
    model, tokens = small_model(), np.array([5, 9, 0, 7, 0, 0])
    bounds = np.array([0, 3, 5, 6])
    for text, found in enumerate(hm.log_chances(model, tokens, bounds)):
        own, total = tokens[bounds[text]:bounds[text + 1]], 0.0
        for walk in itertools.product(range(hm.STATES), repeat=own.size):
            chance = model.start[walk[0]]
            for i, state in enumerate(walk):
                chance *= model.kinds[own[i], state] * (model.moves[state, walk[i + 1]] if i + 1 < own.size else 1)
            total += chance
        assert math.isclose(found, math.log10(total))


def test_training_makes_the_texts_likelier():
    model, random = small_model(), np.random.default_rng(4)
    tokens = np.concatenate([random.integers(low, low + 9, 120) for low in (1, 30, 1, 30)])
    bounds, before = np.array([0, 120, 240, 360, 480]), -np.inf
    for _ in range(4):
        now = hm.log_chances(model, tokens, bounds).sum()
        assert now > before
        before = now
        counts, log_chance = hm.expected_counts(model, tokens, bounds)
        assert math.isclose(log_chance, now)
        assert math.isclose(counts[2].sum(), tokens.size)
        model = hm.Model(*(c + 1e-9 for c in counts))


def test_training_equals_passes_over_all_texts_at_once(spark):
    texts = [f"{a} {b} {a}" for a in GERMAN for b in GERMAN] * 21
    found = hm.train(documents(spark, texts))

    _, kind, bounds = hm.read_words(pa.array(texts))
    tokens, bounds = hm.with_ends(kind, bounds)
    random, chances = np.random.default_rng(11), [-np.inf]
    model = hm.Model(np.ones(hm.STATES), np.ones((hm.STATES, hm.STATES)) + 20 * np.eye(hm.STATES),
                     random.uniform(0.5, 1.5, (hm.KINDS, hm.STATES)))
    while len(chances) < 3 or chances[-1] - chances[-2] > 1e-5:
        chances.append(hm.log_chances(model, tokens, bounds).sum() / tokens.size)
        start, moves, kinds = hm.expected_counts(model, tokens, bounds)[0]
        model = hm.Model(start + 0.1, moves + 0.1, kinds + 0.01)
    assert np.allclose(found.moves, model.moves) and np.allclose(found.kinds, model.kinds)


def test_scores_and_counts_of_whole_texts(spark):
    texts = made_up_texts(120)
    texts += [" ".join(GERMAN[(i * k) % 10] for k in range(60)) for i in range(40)] + ["neverseen words", "neverseen words"]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id < 3"))
    rows = hm.score_texts(docs, "doc_id % 5 = 1").collect()
    assert len(rows) == len(texts) + 3

    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
             for text in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 5 != 1 for w in own)
    counts.update(w for i in (0, 2) for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    for row in rows:
        own = words[row.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.held_out == (row.doc_id % 5 == 1)
    unseen = [row for row in rows if row.held_out]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)


def test_no_training_texts_and_no_texts(spark):
    docs = documents(spark, ["a b", None])
    rows = hm.score_texts(docs, "true").collect()
    assert {(row.n_tokens, row.n_known, row.train_tokens) for row in rows} == {(3, 0, 0), (1, 0, 0)}
    assert all(math.isfinite(row.score) for row in rows)
    assert hm.score_texts(docs.limit(0), "false").count() == 0
