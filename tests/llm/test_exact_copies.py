"""Groups of equal texts against a dictionary of texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockyard.llm.exact_copies import group_exact_copies
from tests.llm.samples import documents, made_up_texts


@pytest.mark.parametrize("keep_largest", [False, True])
def test_groups_equal_a_dictionary_of_texts(spark, keep_largest):
    draw = random.Random(2)
    # One text makes up a third of all rows, so its copies lie in several tasks.
    texts = made_up_texts(150) + ["the most common text " * 3] * 200
    texts += draw.choices(texts[:150], k=60) + ["x" * 3000, "x" * 2999 + "y", None, ""]
    draw.shuffle(texts)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    rows = group_exact_copies(documents(spark, texts).repartition(5), keep_largest=keep_largest).collect()
    assert len(rows) == len(texts)
    for row in rows:
        group = groups[texts[row.doc_id] or ""]
        keep = max(group) if keep_largest else min(group)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), row.doc_id == keep)
        assert bytes(row.digest) == hashlib.sha256((texts[row.doc_id] or "").encode()).digest()


def test_all_rows_equal(spark):
    rows = group_exact_copies(documents(spark, ["same"] * 500)).collect()
    assert {(row.keep_id, row.group_size) for row in rows} == {(0, 500)} and sum(row.kept for row in rows) == 1


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = documents(spark, ["a", "b", "A"])
    assert group_exact_copies(docs.limit(0)).count() == 0
    nameless = spark.sql("select cast(null as long), text, '' from values ('a'), ('c'), ('c') as t(text)")
    rows = group_exact_copies(docs.union(docs.where("doc_id = 1")).union(nameless)).collect()
    found = sorted((row.keep_id is None, row.keep_id, row.group_size, row.kept) for row in rows if row.keep_id is not None)
    assert found == [(False, 0, 2, False), (False, 0, 2, True), (False, 1, 2, False), (False, 1, 2, True), (False, 2, 1, True)]
    assert sorted(row.kept for row in rows if row.keep_id is None) == [False, True]


def test_texts_can_be_made_alike_first(spark):
    rows = group_exact_copies(documents(spark, ["A b", "a B", "ab"]), text=F.lower("text")).collect()
    assert sorted((row.doc_id, row.keep_id) for row in rows) == [(0, 0), (1, 0), (2, 2)]
