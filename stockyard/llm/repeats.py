"""Passages that stand in the corpus before, found by fingerprints of windows.

A window's identifier is a hash of its bytes, joined from those of shorter
strings: the identifier of 2k bytes is made of those of k bytes here and k bytes
on.  Equal identifiers are then grouped across the corpus.

Not every window travels on its own.  Each window of the wanted length picks the
place in it whose short identifier is least, so equal windows pick the same
place.  Neighbouring windows mostly pick the same one, and travel as one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.blocks import BYTE_KEYS, blocks, flat, joined, spans_of
from stockyard.llm.scratch import saved

LENGTH = 100
BUCKET_BYTES = 24
#: A window reaches at least this far beyond its suffix's first bytes, to the left or to the right.
REACH = (LENGTH - BUCKET_BYTES) // 2
NO_ID = -(1 << 63)


def refined(ids: np.ndarray, step: int) -> np.ndarray:
    """Identifiers of longer strings, from those that start here and ``step`` further on."""
    return joined(ids[:-step], ids[step:]) if ids.size > step else ids[:0]


def bucket_ids(data: np.ndarray, length: int) -> np.ndarray:
    """The identifier of the ``length`` bytes from each place."""
    ids, covered = BYTE_KEYS[data], 1
    while covered < length:
        step = min(covered, length - covered)
        ids, covered = refined(ids, step), covered + step
    return ids


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values, covered = np.minimum(values[:-step], values[step:]), covered + step
    return values


def picked_suffixes(texts: pa.Array) -> dict[str, np.ndarray]:
    """The suffixes that windows pick: text number, place, first and last window, and identifiers.

    ``bucket`` stands for the suffix's first bytes, ``context`` for all bytes of
    its windows, ``left`` and ``right`` for the bytes up to REACH beside the first.
    """
    data, offsets = flat(texts)
    long_texts = np.diff(offsets) >= LENGTH
    if not long_texts.any():
        return {name: np.zeros(0, np.int64) for name in ("text", "at", "low", "high", "bucket", "context", "left", "right")}
    ids = bucket_ids(data, BUCKET_BYTES)
    place_bits = np.uint64((1 << int(data.size).bit_length()) - 1)
    least = sliding_least((ids & ~place_bits) | np.arange(ids.size, dtype=np.uint64), LENGTH - BUCKET_BYTES + 1)
    inside = np.zeros(least.size + 1, np.int64)
    np.add.at(inside, offsets[:-1][long_texts], 1)
    np.add.at(inside, (offsets[1:] - LENGTH + 1)[long_texts], -1)
    inside = np.cumsum(inside[:-1]) > 0
    change = np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))
    low = np.flatnonzero(change)
    high = np.append(low[1:], least.size) - 1
    low, high = low[inside[low]], high[inside[low]]
    at = (least[low] & place_bits).astype(np.int64)
    text = np.searchsorted(offsets, low, side="right") - 1

    spread = ((high - low) * LENGTH + at - low).astype(np.uint64)
    context = joined(joined(window_ids(ids, low), window_ids(ids, high)), spread)
    beside = refined(ids, REACH - BUCKET_BYTES)
    left, right = at - REACH, at + BUCKET_BYTES
    has_left, has_right = left >= offsets[text], right + REACH <= offsets[text + 1]
    return {"text": text, "at": at - offsets[text], "low": low - offsets[text], "high": high - offsets[text],
            "bucket": ids[at].view(np.int64), "context": context.view(np.int64),
            "left": np.where(has_left, beside[np.maximum(left, 0)], 0).astype(np.uint32).astype(np.int64),
            "right": np.where(has_right, beside[np.minimum(right, beside.size - 1)], 0).astype(np.uint32).astype(np.int64)}


def window_ids(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Identifiers of whole windows, refined from those of their first bytes at later offsets."""
    double = joined(ids[starts], ids[starts + BUCKET_BYTES])
    later = joined(ids[starts + 2 * BUCKET_BYTES], ids[starts + 3 * BUCKET_BYTES])
    return joined(joined(double, later), ids[starts + LENGTH - BUCKET_BYTES])


def list_suffixes(docs: DataFrame) -> DataFrame:
    """A row for each picked suffix.

    Suffixes whose context a task has seen in an earlier place are ``settled``
    there: they repeat something whatever other tasks hold.  They get buckets
    of their own, so a passage in very many documents doesn't fill one bucket.
    """
    names = ["doc", "at", "low", "high", "bucket", "context", "left", "right"]

    def run(batches):
        for block in blocks(batches, "text"):
            found = picked_suffixes(block.column("text"))
            doc = block.column("doc").to_numpy(zero_copy_only=False)[found["text"]]
            order = np.lexsort((found["at"], doc, found["context"]))
            same = np.append(False, np.diff(found["context"][order]) == 0) if order.size else np.zeros(0, bool)
            first = np.maximum.accumulate(np.where(same, 0, np.arange(order.size))) if order.size else order
            settled = np.zeros(order.size, bool)
            settled[order] = (doc[order] != doc[order][first]) | (found["at"][order] != found["at"][order][first])
            own = joined(found["context"].view(np.uint64), np.arange(order.size, dtype=np.uint64)).view(np.int64)
            found["bucket"] = np.where(settled, own, found["bucket"])
            yield pa.RecordBatch.from_arrays([pa.array(doc), *(pa.array(found[n]) for n in names[1:]), pa.array(settled)],
                                             names=[*names, "settled"])

    return docs.mapInArrow(run, ", ".join(f"{name} long" for name in names) + ", settled boolean")


def repeated_windows(suffixes: DataFrame) -> DataFrame:
    """``doc``, ``low``, ``high`` of window ranges that repeat, or of which some may (``open``)."""
    crowded = (suffixes.withColumn("members", F.count("*").over(Window.partitionBy("bucket")))
               .where("settled or members > 1"))
    whole = Window.partitionBy("bucket", "context")
    partners = [F.min("context").over(Window.partitionBy("bucket", side)) !=
                F.max("context").over(Window.partitionBy("bucket", side)) for side in ("left", "right")]
    own, first = F.struct("doc", "at"), F.min(F.struct("doc", "at")).over(whole)
    return (crowded.withColumns({"repeats": F.col("settled") | (own != first), "open": partners[0] | partners[1]})
            .where("repeats or open").select("doc", "low", "high", (~F.col("repeats")).alias("open")))


def repeated_starts(touched: DataFrame) -> DataFrame:
    """``doc`` and ``starts`` of single windows in open ranges that stand earlier, too."""
    def run(batches):
        for block in blocks(batches, "text"):
            data, offsets = flat(block.column("text"))
            ids = bucket_ids(data, BUCKET_BYTES)
            ranges = block.column("ranges")
            text = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
            low, high, is_open = (ranges.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
            text, low, high = text[is_open], low[is_open], high[is_open]
            n = high - low + 1
            start = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
            text = np.repeat(text, n)
            doc = block.column("doc").to_numpy()[text]
            window = window_ids(ids, start + offsets[text]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (window, doc, start)], names=["window", "doc", "start"])

    windows = touched.where(F.exists("ranges", lambda r: r.open)).mapInArrow(run, "window long, doc long, start long")
    own = F.struct("doc", "start")
    return (windows.withColumn("first", F.min(own).over(Window.partitionBy("window"))).where(own != F.col("first"))
            .groupBy("doc").agg(F.collect_set("start").alias("starts")))


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``doc_id``, ``removed`` and ``kept_bytes`` of the documents that repeat something.

    Every byte inside a string of LENGTH bytes that also starts earlier, in a
    document of smaller id or further up in the same one, is removed.  Strings
    are compared as they were given.  ``removed`` lists the removed ranges and
    ``kept_bytes`` joins the rest, which may end within a character.  With
    ``as_text`` a string of its whole characters comes instead, ``kept_text``.
    Texts under LENGTH bytes, null ones included, have nothing to remove.  A
    null id counts as the smallest.  Rows that repeat an id count as one document.
    """
    known = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    marks = saved(repeated_windows(list_suffixes(known)), "repeats")
    ranges = marks.groupBy("doc").agg(F.collect_set(F.struct("low", "high", "open")).alias("ranges"))
    touched = saved(known.join(ranges, "doc"), "touched")
    all_ranges = touched.join(repeated_starts(touched), "doc", "left").select(
        "doc", "text", F.concat(
            F.transform(F.filter("ranges", lambda r: ~r.open), lambda r: F.struct(r.low.alias("low"), r.high.alias("high"))),
            F.transform(F.coalesce("starts", F.array().cast("array<long>")),
                        lambda s: F.struct(s.alias("low"), s.alias("high")))).alias("ranges"))

    def run(batches):
        for block in blocks(batches, "text"):
            data, offsets = flat(block.column("text"))
            ranges = block.column("ranges")
            base = offsets[np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())]
            edge = np.zeros(data.size + 1, np.int64)
            np.add.at(edge, base + ranges.flatten().field(0).to_numpy(zero_copy_only=False), 1)
            np.add.at(edge, base + ranges.flatten().field(1).to_numpy(zero_copy_only=False) + LENGTH, -1)
            gone = np.cumsum(edge[:-1]) > 0
            starts, ends, text = spans_of(gone, offsets)
            spans = pa.StructArray.from_arrays([pa.array(starts - offsets[text]), pa.array(ends - offsets[text])],
                                               names=["start", "end"])
            removed = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(len(ranges) + 1)).astype(np.int32)), spans)
            kept_before = np.append(0, np.cumsum(~gone))[offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(ranges),
                                         [None, pa.py_buffer(kept_before), pa.py_buffer(data[~gone])])
            if as_text:
                kept = pa.array([value.decode(errors="ignore") for value in kept.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([block.column("doc"), removed, kept], names=["doc", "removed", name])

    name, kind = ("kept_text", "string") if as_text else ("kept_bytes", "binary")
    changed = all_ranges.mapInArrow(run, f"doc long, removed array<struct<start:long,end:long>>, {name} {kind}")
    return changed.where(F.size("removed") > 0).select(
        F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "removed", name)
