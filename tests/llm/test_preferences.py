"""Ranking learned from pairs: accuracy on rows whose labels were never seen."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockyard.llm import preferences
from stockyard.llm.statistics import quantile
from tests.llm.samples import ODD_TEXTS, documents, made_up_texts


def test_held_out_texts_are_told_apart(spark):
    clean = made_up_texts(160)[:160]
    # Deliberately bad texts, made up for the test.
    spoilt = [" ".join(word + "%%%" for word in text.split()) for text in made_up_texts(60, seed=9)[:60]]
    docs = documents(spark, clean + spoilt)
    labels = docs.selectExpr("doc_id", "cast(doc_id < 160 as int) quality").where("doc_id % 3 > 0")
    ranking = preferences.fit_ranking(docs, labels)
    rows = preferences.rank_quality(docs, ranking).where("doc_id % 3 = 0").collect()
    right = sum((row.predicted == 1) == (row.doc_id < 160) for row in rows)
    assert right >= 0.95 * len(rows)
    assert all(0 <= row.score <= 1 and (row.score >= 0.7) == (row.predicted == 1) for row in rows)


def test_odd_texts_and_one_sided_labels_have_scores(spark):
    docs = documents(spark, ODD_TEXTS)
    for quality, predicted in ((1, 1), (0, 0)):
        ranking = preferences.fit_ranking(docs, docs.selectExpr("doc_id", f"{quality} quality"))
        rows = preferences.rank_quality(docs, ranking).collect()
        assert len(rows) == len(ODD_TEXTS) and {row.predicted for row in rows} == {predicted}


def test_every_labelled_text_is_learned_from(spark):
    ids = spark.range(20_600).orderBy(F.xxhash64("id"), "id").toPandas()["id"].tolist()
    spoilt = set(ids[-300:])
    # Short texts made up for the test; the spoilt ones are few.
    rows = [(i, f"#%% #{i}% %%" if i in spoilt else f"some plain words {i}", int(i not in spoilt)) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    ranking = preferences.fit_ranking(docs, docs.select("doc_id", "quality"))
    found = preferences.rank_quality(docs, ranking).where("predicted = 0").select("doc_id").collect()
    assert {row.doc_id for row in found} == spoilt


@pytest.mark.parametrize("share", [0, 0.07, 0.5, 0.951, 1])
def test_quantiles_are_exact(spark, share):
    draw = np.random.default_rng(3)
    values = np.concatenate([draw.normal(size=700) ** 5, np.full(200, 0.25), [1e9, -1e-9]])
    column = spark.createDataFrame([(float(v),) for v in values], "v double")
    assert quantile(column, share) == pytest.approx(np.quantile(values, share), rel=1e-12)
