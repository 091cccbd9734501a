"""Document quality by pairwise preference (Bradley-Terry).

The chance that document a is better than document b is the logistic function
of the difference of their scores.  A score is a weighted sum of features of
the text, so its weights are those of a logistic regression without intercept
on feature differences of pairs.  The cut between good and bad is a quantile
of the scores of labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.blocks import with_columns
from stockyard.llm.scratch import saved
from stockyard.llm.statistics import quantile, rule_counts, shares

GOOD_FROM = 0.7
BAD_ROWS_PER_GROUP = 4


@dataclass(frozen=True)
class Ranking:
    weights: np.ndarray
    cut: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, and GOOD_FROM at the cut."""
        above = rows @ self.weights - self.cut + np.log(GOOD_FROM / (1 - GOOD_FROM))
        return 1 / (1 + np.exp(-np.clip(above, -500, 500)))


def features(texts: pa.Array) -> np.ndarray:
    """Shares of the text, and their square roots, which tell small shares from none."""
    table = shares(rule_counts(texts))
    return np.hstack([table, np.sqrt(table)])


def fit_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from pairs of a good and a bad document among all labelled ones.

    Rows meet in groups of about four bad documents, drawn by a hash of the
    id, and each good document is compared with the bad ones of its group.
    Without rows of both kinds every text scores GOOD_FROM or more when the
    labels are good or absent, and less when they are bad.
    """
    known = (labels.where("quality is not null and doc_id is not null")
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    described = with_columns(docs, "features array<double>",
                             lambda texts: [pa.array(list(features(texts)), pa.list_(pa.float64()))], keep=["doc_id"])
    rows = saved(described.join(known, "doc_id"), "labelled-features")  # features are joined, so texts stay where they are
    bad_rows, all_rows = rows.agg(F.count_if(F.col("quality") == 0), F.count("*")).first()
    width = 2 * shares(rule_counts(pa.array([""]))).shape[1]
    if bad_rows in (0, all_rows):
        return Ranking(np.zeros(width), 1.0 if bad_rows else 0.0)

    group = F.pmod(F.xxhash64(F.lit("group"), "doc_id"), F.lit(-(-bad_rows // BAD_ROWS_PER_GROUP)))
    drawn = rows.withColumn("group", group)
    good = drawn.where("quality = 1").select("group", "doc_id", F.col("features").alias("good"))
    bad = drawn.where("quality = 0").select("group", F.col("features").alias("bad"))
    won = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("double")
    pairs = good.join(bad, "group").select(
        won.alias("label"),
        array_to_vector(F.zip_with("good", "bad", lambda g, b: (g - b) * (2 * won - 1))).alias("features"))
    model = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs)
    weights = model.coefficients.toArray()

    score = F.aggregate(F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w),
                        F.lit(0.0), lambda total, x: total + x)
    return Ranking(weights, quantile(rows.select(score.alias("score")), bad_rows / all_rows))


def rank_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from GOOD_FROM on).

    Null and empty texts have features of zero and get the score of these.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = ranking.scores(features(texts))
        return [pa.array(scores), pa.array((scores >= GOOD_FROM).astype(np.int32))]

    return with_columns(docs, "score double, predicted int", compute)
