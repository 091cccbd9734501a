"""Groups of documents with the same text, found by sorting the corpus by content.

Sampled splitters deal the texts over tasks by range, and each task sorts its
share, spilling to disk as needed, so equal texts end up next to each other.
Neighbours are then compared in full.  A text's place is given by its first
bytes, its digest and the document's id: the id lets a group of many copies
spread over several tasks, and keeps the splitters short however long texts are.

What crosses from one task's range into the next is joined afterwards, from
one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.scratch import saved

HEAD_BYTES = 32

RUN_ROWS = "doc_id {id}, digest binary, leads boolean, part int, run long, first_text string, last_text string"


def number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's number and the run of equal neighbours of each sorted row.

    The last row is no document: it holds the texts at both ends of the task's range.
    """
    part, run, first, last = TaskContext.get().partitionId(), -1, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        texts, doc_id = batch.column("text"), batch.schema.field("doc_id")
        schema = pa.schema([doc_id, ("digest", pa.binary()), ("leads", pa.bool_()), ("part", pa.int32()),
                            ("run", pa.int64()), ("first_text", pa.string()), ("last_text", pa.string())])
        leads = np.ones(batch.num_rows, bool)
        leads[1:] = ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        leads[0] = last is None or texts[0].as_py() != last
        runs = run + np.cumsum(leads)
        first, last, run = texts[0].as_py() if first is None else first, texts[-1].as_py(), int(runs[-1])
        nothing = pa.nulls(batch.num_rows, pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("digest"), pa.array(leads), pa.array(np.full(len(runs), part, np.int32)),
             pa.array(runs), nothing, nothing], schema=schema)
    if last is not None:
        yield pa.RecordBatch.from_pylist([{"part": part, "run": run, "first_text": first, "last_text": last}], schema=schema)


def continued_runs(ends: DataFrame) -> DataFrame:
    """``part``, ``run`` 0, ``head_part`` and ``head_run`` of runs that began in an earlier task's range.

    ``ends`` has one row for each task that had documents.
    """
    in_order = Window.orderBy("part")
    earlier = ends.select("part", "run", F.lag("part").over(in_order).alias("before"))
    met = (earlier.join(ends.select("part", "first_text"), "part")
           .join(ends.select(F.col("part").alias("before"), "last_text"), "before", "left")
           .select("part", "run", F.coalesce(F.col("first_text") == F.col("last_text"), F.lit(False)).alias("continues")))
    # A range that is all one continued run passes the question on to the range before it.
    begins = F.when(~(F.col("continues") & (F.col("run") == 0)), F.struct("part", "run"))
    head = F.last(begins, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (met.withColumn("head", head).where("continues")
            .select("part", F.lit(0).cast("long").alias("run"),
                    F.col("head.part").alias("head_part"), F.col("head.run").alias("head_run")))


def group_exact_copies(docs: DataFrame, text: Column | None = None, keep_largest: bool = False) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` (SHA-256), one row per row of ``docs``.

    ``text`` is what must be equal: the column of that name as it is, unless
    given.  Null counts as empty.  Of equal texts the row with the smallest id
    stays, or the largest with ``keep_largest``; rows without an id stay only
    if no other does, and of rows that repeat both id and text one stays.
    """
    content = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    keyed = docs.select("doc_id", content.alias("text")).select(
        "doc_id", "text", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.substring(F.col("text").cast("binary"), 1, HEAD_BYTES).alias("head"))
    by_id = F.col("doc_id").desc_nulls_last() if keep_largest else F.col("doc_id").asc_nulls_last()
    ordered = keyed.repartitionByRange("head", "digest", by_id).sortWithinPartitions("head", "digest", by_id)

    declared = RUN_ROWS.format(id=docs.schema["doc_id"].dataType.simpleString())
    rows = saved(ordered.select("doc_id", "text", "digest").mapInArrow(number_runs, declared), "runs")

    members = rows.where("first_text is null")
    continued = continued_runs(rows.where("first_text is not null").select("part", "run", "first_text", "last_text"))
    chosen = F.max("doc_id") if keep_largest else F.min("doc_id")
    runs = (members.groupBy("part", "run").agg(chosen.alias("own_keep"), F.count("*").alias("own_size"))
            .join(continued, ["part", "run"], "left")
            .withColumns({"continued": F.col("head_part").isNotNull(), "head_part": F.coalesce("head_part", "part"),
                          "head_run": F.coalesce("head_run", "run")}))
    best = F.max("own_keep") if keep_largest else F.min("own_keep")
    groups = runs.groupBy("head_part", "head_run").agg(best.alias("keep_id"), F.sum("own_size").alias("group_size"))
    # Rows meet their group by run, and no run is longer than a task's range.
    known = runs.join(groups, ["head_part", "head_run"]).select("part", "run", "continued", "keep_id", "group_size")
    return members.join(known, ["part", "run"]).select(
        "doc_id", "keep_id", "group_size", (F.col("leads") & ~F.col("continued")).alias("kept"), "digest")
