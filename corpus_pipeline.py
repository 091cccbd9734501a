"""From raw documents to token ids: the stages that clean a training corpus, in order.

Each stage takes the documents that the one before it kept, writes its result to
the shared folder of the cluster, and hands it on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.columns import quote
from stockyard.llm import byte_pairs, decontaminate, near_duplicates, repeats, rules
from stockyard.llm.queries import read_rank_file, table
from stockyard.llm.scratch import only_result, saved


#: The columns that the stages read.
READ = ("doc_id", "text")


def in_full(docs: DataFrame) -> DataFrame:
    """What the stages read, and the other columns as ``document``, which keeps them apart from a stage's own."""
    others = F.struct(*[F.col(quote(c)) for c in docs.columns if c not in READ])
    return docs.select(*READ, others.alias("document"))


def columns_of(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` out of those that :func:`in_full` makes, some of them changed."""
    return [(changed[f.name] if f.name in changed else F.col(f.name) if f.name in READ
             else F.col("document").getField(f.name)).cast(f.dataType).alias(f.name) for f in docs.schema.fields]


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them."""
    forest = rules.fit_forest(docs, table(spark, base_dir, "labels"))
    return rules.judge_quality(in_full(docs), forest).where("kept").select(*columns_of(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document of least id among near duplicates; rows that repeat a kept id stay.

    Null and empty texts, and rows without an id, resemble nothing and stay.
    """
    copies = only_result(spark, lambda: near_duplicates.group_near_duplicates(docs).where("not kept")
                         .select(F.col("doc_id").alias("copy_id")).distinct(), "copies")
    return in_full(docs).join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti").select(*columns_of(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus.

    Characters of which a part was cut go, too.  ``n_chars`` follows the text,
    and documents of which nothing is left are dropped.  Null and empty texts
    have nothing to cut and stay.
    """
    changed = repeats.remove_repeats(docs, as_text=True).select(
        F.col("doc_id").alias("changed_id"), F.col("kept_text").alias("rest"))
    cut = in_full(docs).join(changed, F.col("doc_id").eqNullSafe(F.col("changed_id")), "left")
    length = F.when(F.col("rest").isNull(), F.col("document.n_chars")).otherwise(F.char_length("rest"))
    return cut.where("rest is null or trim(rest) != ''").select(
        *columns_of(docs, text=F.coalesce("rest", "text"), n_chars=length))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items; null and empty texts hold none and stay."""
    found = decontaminate.find_contamination(in_full(docs), table(spark, base_dir, "benchmark"))
    return found.where("not contaminated").select(*columns_of(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add ``token_ids``, and keep the text that they decode to.

    Null and empty texts have no ids, and are empty afterwards.  A column of
    the name ``token_ids`` is replaced.
    """
    decoded = byte_pairs.encode_and_decode(in_full(docs), read_rank_file())
    kept = docs.select(*[F.col(quote(c)) for c in docs.columns if c.lower() != "token_ids"])
    return decoded.select(*columns_of(kept, text=F.decode("decoded", "UTF-8")), "token_ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents under ``base_dir``; null and empty texts go in the first."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
