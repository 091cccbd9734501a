"""The stages work on what is left, keep the columns, and find what was planted."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_planted_cases_go_and_clean_documents_stay(spark, scratch_dir):
    draw = random.Random(8)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(n))

    clean, item, passage = [prose(130) for _ in range(60)], prose(30), prose(55)
    texts = clean + [clean[3], clean[4] + " and more", prose(70) + " " + item, prose(80) + " " + passage,
                     prose(80) + " " + passage, None, "", " ".join(word + "###" for word in prose(90).split())]
    rows = [(i, text, "en", "web", len(text or ""), "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, KEPT string")
    folder = os.path.join(scratch_dir, "corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id != 67 as int) quality").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    found = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*range(60), 63, 64}
    assert all(found[i].text == clean[i] and found[i].KEPT == "own" and found[i].token_ids for i in range(60))
    assert found[63].text == texts[63] and found[64].text + passage == texts[64].replace(" " + passage, passage)
    assert found[64].n_chars == len(found[64].text)


def test_every_stage_takes_an_empty_table(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs.limit(0), folder)
        assert result.count() == 0 and result.columns[:len(docs.columns)] == docs.columns


def test_columns_of_any_name_pass_through_every_stage(spark, scratch_dir):
    names = ["document", "rest", "changed_id", "copy_id", "a.b", "kept", "decoded", "n_words", "text_"]
    folder = os.path.join(scratch_dir, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 65")
    docs = docs.selectExpr("*", *[f"concat('{name} ', doc_id) `{name}`" for name in names if name != "kept"])
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        rows = result.collect()
        assert result.columns[:len(docs.columns)] == docs.columns and len(rows) > 55
        assert all(row["a.b"] == f"a.b {row.doc_id}" and row["decoded"] == f"decoded {row.doc_id}" for row in rows)
