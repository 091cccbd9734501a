"""Shards are contiguous, gapless and of nearly equal size."""

from __future__ import annotations

import os
import zlib

from stockyard.llm.shards import shard_by_bytes
from tests.llm.samples import documents, made_up_texts


def test_shards_are_contiguous_balanced_and_numbered_without_gaps(spark):
    texts = made_up_texts(300)
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id < 5")).union(spark.sql("select null, 'no id', ''"))
    rows = shard_by_bytes(docs.repartition(7), shards=6).collect()
    assert len(rows) == len(texts) + 6
    for row in rows:
        text = (texts[row.doc_id] or "").encode() if row.doc_id is not None else b"no id"
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
    shards = [sorted((r.slot, -1 if r.doc_id is None else r.doc_id) for r in rows if r.shard == s) for s in range(6)]
    assert all([slot for slot, _ in shard] == list(range(len(shard))) for shard in shards)
    in_order = [doc_id for shard in shards for _, doc_id in shard]
    assert in_order == sorted(in_order)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(6)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)


def test_few_or_no_documents(spark):
    assert shard_by_bytes(documents(spark, []), shards=4).count() == 0
    rows = shard_by_bytes(documents(spark, [None, ""]), shards=4).orderBy("doc_id").collect()
    assert [(r.size, r.text_crc32) for r in rows] == [(1, 0), (1, 0)] and rows[0].shard < rows[1].shard


def test_shards_hold_the_whole_documents(spark, scratch_dir):
    texts = made_up_texts(120)
    docs = documents(spark, texts).selectExpr("*", "doc_id * 2 as Slot")
    path = os.path.join(scratch_dir, "written-shards")
    places = {row.doc_id: (row.shard, row.slot) for row in shard_by_bytes(docs.repartition(5), shards=4, path=path).collect()}
    assert {name for name in os.listdir(path) if "=" in name} == {f"shard={n}" for n in range(4)}
    for number in range(4):
        rows = spark.read.parquet(f"{path}/shard={number}").orderBy("slot").collect()
        assert [row.slot for row in rows] == list(range(len(rows)))
        assert all((row.text, row.n_words) == (texts[row.doc_id], "kept as it is") for row in rows)
        assert all(places.pop(row.doc_id) == (number, row.slot) for row in rows)
    assert not places
