"""Find benchmark passages in documents by a prefix-filtered join.

Items and documents are cut into shingles of three words.  A window of
benchmark words stands in a document only if the window's rarest shingle does,
so each window is listed under that one, and documents are joined with windows
on it.  A match fixes where the window would have to start; windows that would
stick out of the document are dropped, and the rest are compared word by word.

Neither table passes through the driver.  It only gathers tables of a fixed
size: which slots benchmark shingles fall into, and how often documents hold
those.  They spare the join most of the documents' words.  Where shingles share
a slot, more rows are compared; none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.blocks import LOWER, blocks, flat, joined, span_keys, spans_of, with_columns
from stockyard.llm.scratch import saved

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bits of a shingle's slot in the table of listed shingles (2 MB), and in that of their counts (8 MB).
LISTED_BITS, COUNT_BITS = 24, 20
#: Documents hand on their listed shingles in batches of so many.
BATCH_ROWS = 1 << 16

#: Letters a to z, digits, and every byte of characters beyond ASCII; text is lower-cased first.
IN_WORD = np.array([chr(b).isalnum() and not chr(b).isupper() or b >= 0x80 for b in range(256)])


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word of the texts, and where each text's words start (and the last end)."""
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends, text = spans_of(IN_WORD[data], offsets)
    return span_keys(data, starts, ends), np.searchsorted(text, np.arange(offsets.size))


def word_numbers(texts: pa.Array) -> np.ndarray:
    """How many words each text has."""
    data, offsets = flat(texts)
    _, _, text = spans_of(IN_WORD[LOWER[data]], offsets)
    return np.bincount(text, minlength=len(texts))


def shingles(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For one word, two and three: where shingles of that size start, and their keys."""
    end = np.repeat(bounds[1:], np.diff(bounds))
    at, keys = np.arange(words.size), np.zeros(words.size, np.uint64)
    for size in range(1, SHINGLE_WORDS + 1):
        fits = at + size <= end[at]
        at, keys = at[fits], keys[fits]
        keys = joined(keys, words[at + size - 1])
        yield size, at, keys


def item_shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of three words, or of all words of a shorter item: where they start, and their keys."""
    own = np.repeat(np.minimum(np.diff(bounds), SHINGLE_WORDS), np.diff(bounds))
    found = [(at[own[at] == size], keys[own[at] == size]) for size, at, keys in shingles(words, bounds)]
    return tuple(np.concatenate(column) for column in zip(*found))


def count_slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def listed_slots(keys: DataFrame) -> np.ndarray:
    """A bit for each slot, set where one of the keys (column ``shingle``) falls into it."""
    slot = F.col("shingle").bitwiseAND((1 << LISTED_BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    rows = keys.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << LISTED_BITS - 6, np.int64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def is_listed(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(64 * table.size - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def benchmark_shingles(benchmark: DataFrame) -> DataFrame:
    """The key of every shingle that a window may be listed under."""
    def run(batches):
        for block in blocks(batches, "text"):
            _, keys = item_shingles(*word_keys(block.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(keys).view(np.int64))], names=["shingle"])

    return benchmark.select("text").mapInArrow(run, "shingle long")


def corpus_counts(docs: DataFrame, listed: np.ndarray) -> np.ndarray:
    """How often all documents hold the listed shingles, by slot."""
    shared = docs.sparkSession.sparkContext.broadcast(listed)

    def run(batches):
        for block in blocks(batches, "text"):
            found = [keys[is_listed(keys, shared.value)] for _, _, keys in shingles(*word_keys(block.column("text")))]
            slot, n = np.unique(count_slot(np.concatenate(found)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n)], names=["slot", "n"])

    rows = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def word_lists(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words from each start to its end, as lists."""
    offsets = np.append(0, np.cumsum(end - start))
    place = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(words[place].view(np.int64)))


def windows_by_rarest(benchmark: DataFrame, counts: np.ndarray) -> DataFrame:
    """Each item's windows: ``item_id``, ``words``, the rarest ``shingle`` and how many words stand before it.

    An item of too few words is one window.  Of shingles that are equally rare, the one with the least key counts.
    """
    shared = benchmark.sparkSession.sparkContext.broadcast(counts)

    def run(batches):
        for block in blocks(batches, "text"):
            words, bounds = word_keys(block.column("text"))
            sizes = np.diff(bounds)
            n = np.where(sizes > 0, np.maximum(sizes - WINDOW_WORDS + 1, 1), 0)
            item = np.repeat(np.arange(sizes.size), n)
            start = np.arange(n.sum()) + np.repeat(bounds[:-1] - (np.cumsum(n) - n), n)
            end = start + np.minimum(sizes[item], WINDOW_WORDS)
            at, keys = item_shingles(words, bounds)
            rank = np.full(words.size + WINDOW_WORDS, at.size)  # places where no shingle starts come last
            rank[at[np.lexsort((keys, shared.value[count_slot(keys)]))]] = np.arange(at.size)
            last = end - np.minimum(sizes[item], SHINGLE_WORDS)
            steps = start + np.arange(WINDOW_WORDS)[:, None]
            before = np.argmin(np.where(steps <= last, rank[steps], at.size), axis=0)
            key_at = np.zeros(words.size, np.uint64)
            key_at[at] = keys
            yield pa.RecordBatch.from_arrays(
                [block.column("item_id").take(pa.array(item)), word_lists(words, start, end),
                 pa.array(key_at[start + before].view(np.int64)), pa.array(before)],
                names=["item_id", "words", "shingle", "before"])

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return items.mapInArrow(run, "item_id string, words array<long>, shingle long, before long")


def listed_places(texts: DataFrame, listed: np.ndarray) -> DataFrame:
    """Where texts hold listed shingles: ``text_key``, ``shingle``, ``at``, and the words ``around``.

    Those reach as far as a window may, and begin ``lead`` words before the shingle.
    """
    shared = texts.sparkSession.sparkContext.broadcast(listed)
    reach = WINDOW_WORDS - SHINGLE_WORDS

    def run(batches):
        for block in blocks(batches, "text"):
            words, bounds = word_keys(block.column("text"))
            text = np.repeat(np.arange(bounds.size - 1), np.diff(bounds))
            for size, places, keys in shingles(words, bounds):
                held = is_listed(keys, shared.value)
                places, keys = places[held], keys[held]
                beside = reach if size == SHINGLE_WORDS else 0  # shorter shingles are whole windows
                for first in range(0, places.size, BATCH_ROWS):
                    at, key = places[first:first + BATCH_ROWS], keys[first:first + BATCH_ROWS]
                    start = np.maximum(at - beside, bounds[text[at]])
                    end = np.minimum(at + size + beside, bounds[text[at] + 1])
                    yield pa.RecordBatch.from_arrays(
                        [block.column("text_key").take(pa.array(text[at])), pa.array(key.view(np.int64)),
                         pa.array(at - bounds[text[at]]), pa.array(at - start), word_lists(words, start, end)],
                        names=["text_key", "shingle", "at", "lead", "around"])

    return texts.mapInArrow(run, "text_key binary, shingle long, at long, lead long, around array<long>")


def text_key() -> Column:
    """Equal for equal texts, which hold the same passages; null for a null text."""
    return F.unhex(F.sha2(F.col("text").cast("binary"), 256))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``item_ids`` (as sorted strings) and ``contaminated``.

    A word is hit when it lies in a place where ten consecutive words of a
    benchmark item stand (or all words of a shorter item).  Null and empty
    texts have no words and are clean; items without words match nothing, and
    rows of one item id count as one item, those without an id too.
    """
    counts = corpus_counts(docs, listed_slots(benchmark_shingles(benchmark)))
    # Written tables have a known size, by which Spark chooses to broadcast or to shuffle them.
    windows = saved(windows_by_rarest(benchmark, counts), "benchmark-windows")
    places = listed_places(docs.select(text_key().alias("text_key"), "text"), listed_slots(windows))
    start = F.col("lead") - F.col("before")
    here = F.when(start >= 0, F.slice("around", (start + 1).cast("int"), F.size("words")) == F.col("words"))
    hit = F.struct((F.col("at") - F.col("before")).alias("start"), F.size("words").alias("length"))
    found = saved(places.join(windows, "shingle").where(here).groupBy("text_key").agg(
        F.collect_set(hit).alias("hits"), F.collect_set(F.struct("item_id")).alias("items")), "benchmark-passages")

    hit_words = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h.start, h.start + h.length - 1))))
    passages = found.select(F.col("text_key").alias("key of hit text"), F.size(hit_words).cast("long").alias("hit words"),
                            F.array_sort(F.transform("items", lambda item: item.item_id)).alias("items found"))
    counted = with_columns(docs.withColumn("key of text", text_key()), "n_words long",
                           lambda texts: [pa.array(word_numbers(texts))])
    return (counted.join(passages, F.col("key of text") == F.col("key of hit text"), "left")
            .withColumns({"n_hit": F.coalesce("hit words", F.lit(0).cast("long")),
                          "item_ids": F.coalesce("items found", F.array().cast("array<string>")),
                          "contaminated": F.col("hit words").isNotNull()})
            .drop("key of text", "key of hit text", "hit words", "items found"))

