"""Contiguous shards of nearly equal size.

Documents are put in order, dealt over partitions by range and stored so.  Each
partition reports its totals, whose running sums tell where its first row
stands in the whole corpus; a row's shard follows from the bytes before it.
The documents are then written to a folder per shard.  Only totals, a few rows
per partition, are ever gathered, and texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.scratch import saved


def text_size(text: Column) -> Column:
    """Bytes of the text plus one; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def write_shards(docs: DataFrame, shards: int = 16, text_col: str = "text", id_col: str = "doc_id",
                 path: str | None = None) -> DataFrame:
    """Write each document, with all its columns, to its shard; returns what was written.

    Shard n is the folder ``shard=n`` under ``path`` (a new folder; by default
    one that goes when the session ends).  Its rows have a ``slot`` (0, 1, ...
    in each shard), which tells their order.  Both replace columns of the same
    name.  Documents stand in the order of their ids.  Cutting where a
    document's middle passes a multiple of the mean shard size keeps shard
    sizes within one document of each other.  Null texts have size one, null
    ids come first, repeated rows stay next to each other.  Shards may be empty
    when there are few documents.
    """
    text = F.col(text_col).cast("string")
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                        F.col(id_col).alias("id"), text_size(text).alias("size"),
                        F.crc32(F.coalesce(text, F.lit(""))).alias("crc"))
    keys = ["id", "size", "crc"]
    ordered = saved(
        sized.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select("document", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")),
        "documents-in-order", compression="zstd")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("part").agg(F.sum("size").alias("bytes"))
             .withColumn("bytes_before", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)))
             .drop("bytes"))
    total = ordered.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    in_part = Window.partitionBy("part").orderBy("place")
    middle = F.col("bytes_before") + F.sum("size").over(in_part) - F.col("size") / 2
    placed = (ordered.select("part", "place", "size").join(F.broadcast(parts), "part")
              .withColumn("shard", F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1))
                          .cast("int")))
    # Places count on within a partition, so a piece of a shard is known by its first and last one.
    pieces = placed.groupBy("part", "shard").agg(F.count("*").alias("rows"), F.min("place").alias("first"),
                                                 F.max("place").alias("last"))
    in_shard = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.withColumn("rows_before", F.coalesce(F.sum("rows").over(in_shard), F.lit(0))).drop("rows")
    carried = [F.col(f"document.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    dealt = (ordered.drop("size").join(F.broadcast(starts), "part").where(F.col("place").between(F.col("first"), F.col("last")))
             .select(*carried, (F.col("rows_before") + F.col("place") - F.col("first")).alias("slot"), "shard")
             .sortWithinPartitions("shard", "slot"))
    return saved(dealt, "shards", "shard", path=path, compression="zstd")


def shard_by_bytes(docs: DataFrame, shards: int = 16, text_col: str = "text", id_col: str = "doc_id",
                   path: str | None = None) -> DataFrame:
    """Write the documents to shards (:func:`write_shards`) and report what each shard holds.

    Returns ``doc_id``, ``size`` (bytes of the text plus one), ``text_crc32``,
    ``shard`` (0 to ``shards`` - 1) and ``slot``, read from the written shards.
    """
    text = F.col(text_col).cast("string")
    return write_shards(docs, shards, text_col, id_col, path).select(
        F.col(id_col).alias("doc_id"), text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), "shard", "slot")
