"""Jobs over a folder that holds documents, labels, benchmark, pages and embeddings as Parquet."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm import (byte_pairs, centroids, decontaminate, divergence, exact_copies, hidden_markov, languages, licenses,
                           near_duplicates, preferences, repeats, shards)
from stockyard.llm.scratch import saved
from stockyard.session import landed_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(landed_path(base_dir, name))


def read_rank_file() -> byte_pairs.Vocabulary:
    """The vocabulary in the folder that TOKENIZER_DIR names, read on the driver's machine."""
    return byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def fold(parts: int) -> Column:
    """A document's fold, from its id, for keeping rows out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def rank_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for each document, learned from preferences among labelled ones.

    A quarter of the documents is held out: their labels are never seen.
    """
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    ranking = preferences.fit_ranking(docs, table(spark, base_dir, "labels").where(fold(4) != 2))
    return preferences.rank_quality(docs, ranking).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode it again, and report digests of both."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return byte_pairs.encode_and_decode(docs, read_rank_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def scan_document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document states."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select("doc_id", "sentence_ids", "licenses")


def identify_page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each web page, with a text model learned from the documents."""
    model = languages.fit_text_model(table(spark, base_dir, "documents"))
    return languages.identify_languages(table(spark, base_dir, "pages"), model)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal size; ``grown_shard`` is null, as sizes set the cuts."""
    return shards.shard_by_bytes(table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one to keep of each."""
    return near_duplicates.group_near_duplicates(table(spark, base_dir, "documents"), words_each=2)


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands earlier in the corpus, and a digest of what is left of it."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    cut = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    changed = repeats.remove_repeats(docs).select(
        "doc_id", cut.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept"))
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
            .join(changed, "doc_id", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept", "whole").alias("kept_sha256")))


def score_document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is to a language model that a fifth of them is held out from."""
    held_out = "crc32(cast(doc_id as string)) % 5 = 1"
    return hidden_markov.score_texts(table(spark, base_dir, "documents"), held_out)


def cluster_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen clusters of embeddings, how tight each is, and a digest of its centroid."""
    found = centroids.cluster_vectors(table(spark, base_dir, "embeddings"))
    digests = [(number, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
               for number, row in enumerate(found.centroids.tolist())]
    assigned = saved(found.assigned, "embedding-clusters")
    inertias = (assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
                .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
                .join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"))
    return (assigned.join(F.broadcast(inertias), "cluster")  # a row for each of the sixteen
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def find_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the same text, of which the one with the largest id stays."""
    found = exact_copies.group_exact_copies(table(spark, base_dir, "documents"), keep_largest=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def audit_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms by which each stands out."""
    return divergence.audit_sources(table(spark, base_dir, "documents"))
