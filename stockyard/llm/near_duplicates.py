"""Groups of nearly equal documents, from bottom-k sketches.

One hash function orders all word shingles; a document's sketch is its k least.
Documents that resemble each other share much of their sketches, so lists of
the documents that retain the same values generate candidates.  The union of
two sketches estimates how much the documents overlap, and full shingle sets
confirm it.

Documents with equal sets are one class from the start.  Large groups of near
copies first link to a common member; only documents that are still apart are
then compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.blocks import LOWER, SPACE, flat, joined, mixed, span_keys, spans_of, with_columns
from stockyard.llm.scratch import saved

SKETCH_SIZE = 64
LONG_SKETCH = 256
STAR_ROUNDS = 2


def shingle_sets(texts: pa.Array, words_each: int) -> list[np.ndarray]:
    """The sorted distinct shingle keys of each text.

    A text with fewer words than a shingle has one, its whole sequence; one
    without words has none.
    """
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends, text = spans_of(~SPACE[data], offsets)
    words = span_keys(data, starts, ends)
    bounds = np.searchsorted(text, np.arange(offsets.size))
    sizes = np.diff(bounds)
    keys = words.copy()
    for step in range(1, words_each):
        # Short texts use up their words before the shingle is full, and keep what they have.
        within = np.flatnonzero(text[step:] == text[:-step]) if words.size > step else np.zeros(0, np.int64)
        keys[within] = joined(keys[within], words[within + step])
    counts = np.where(sizes > 0, np.maximum(sizes - words_each + 1, 1), 0)
    return [np.unique(keys[start:start + count]) for start, count in zip(bounds[:-1].tolist(), counts.tolist())]


def lists(arrays: list[np.ndarray]) -> pa.Array:
    """Keys as signed numbers in the same order, for Spark."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = (np.concatenate([*arrays, np.zeros(0, np.uint64)]) ^ np.uint64(1 << 63)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def sketch_documents(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the ``sketch``, and ``set_key``, which is equal for equal sets."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, words_each)
        sums = [[int(mixed(s ^ np.uint64(salt)).sum(dtype=np.uint64)) for s in sets] for salt in (1, 2)]
        keys = [f"{len(s):x}-{a:016x}{b:016x}" for s, a, b in zip(sets, *sums)]
        return [pa.array([len(s) for s in sets], pa.int64()), lists([s[:SKETCH_SIZE] for s in sets]), pa.array(keys)]

    return with_columns(docs, "n_shingles long, sketch array<long>, set_key string", compute, keep=["doc_id"])


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node that links (``a``, ``b``) lead to from it."""
    ends = saved(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                 .union(links.select("b", "a")).distinct(), "links")
    labels = saved(ends.groupBy("node").agg(F.min("other").alias("label"))
                   .withColumn("label", F.least("node", "label")), "labels")
    while True:
        around = (ends.join(labels.withColumnRenamed("node", "other"), "other")
                  .groupBy("node").agg(F.min("label").alias("near")))
        step = labels.join(around, "node").select("node", "label", F.least("label", "near").alias("next"))
        ahead = labels.select(F.col("node").alias("next"), F.col("label").alias("further"))
        moved = saved(step.join(ahead, "next").select("node", F.least("next", "further").alias("label"),
                                                      (F.least("next", "further") != F.col("label")).alias("moved")),
                      "labels")
        labels = moved.select("node", "label")
        if not moved.where("moved").limit(1).count():
            return labels


def similar(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size_a + size_b - shared)


def retained_lists(classes: DataFrame) -> DataFrame:
    """``key``, ``rep``, ``size`` and ``company`` of documents that retain the same neighbouring values.

    A list belongs to three values that follow each other in a sketch, which
    unlike single values only similar documents have in common.  When sets
    differ in a fifth of their union or less, the rest forms a run of three
    somewhere, but for sets of four and five shingles, which share a run of
    two.  Longer sets than a sketch miss it about once in ten billion pairs.
    ``company`` adds up how many documents stand in all lists of this one: the
    text that others were copied from has the most.
    """
    def runs(width: int) -> Column:
        firsts = F.sequence(F.lit(1), F.size("sketch") - width + 1)
        return F.transform(firsts, lambda i: F.xxhash64(F.slice("sketch", i, width)))

    none, kept = F.array().cast("array<long>"), F.size("sketch")
    keys = F.concat(F.when(kept > 3, runs(3)).otherwise(none), F.when(kept.isin(4, 5), runs(2)).otherwise(none))
    listed = classes.select("rep", "size", F.explode(keys).alias("key"))
    shared = listed.join(listed.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1"), "key")
    return shared.withColumn("company", F.sum("holders").over(Window.partitionBy("rep"))).drop("holders")


def held_elsewhere(groups: DataFrame, shingles: Column) -> DataFrame:
    """``key``, ``a``, ``size_a``, ``label`` and ``holders`` of those ``shingles`` that another group holds, too.

    A set holds a shingle once, so even one that all documents share is a small part of the rows.
    """
    of_key = Window.partitionBy("key")
    return (groups.select("a", "size_a", "label", F.explode(shingles).alias("key"))
            .withColumns({"holders": F.count("*").over(of_key), "least": F.min("label").over(of_key),
                          "most": F.max("label").over(of_key)})
            .where("least < most").drop("least", "most"))


def in_company(groups: DataFrame) -> DataFrame:
    """The ``groups`` rows that may resemble another group: it holds most of their LONG_SKETCH least shingles.

    Similar sets share four fifths of their union, and so about as much of its
    least shingles.  Three fifths are asked for, which all sets of up to 200
    shingles have then, and longer ones but for one pair in 10^11.
    """
    held = held_elsewhere(groups, F.slice("shingles", 1, LONG_SKETCH)).groupBy("a").agg(F.count("*").alias("held"))
    return groups.join(held, "a").where(F.col("held") >= 0.6 * F.least("size_a", F.lit(LONG_SKETCH))).drop("held")


def rare_lists(groups: DataFrame) -> DataFrame:
    """``key``, ``a``, ``size_a``, ``label``, ``before``, ``left`` and ``leads`` of documents by their rarest shingles.

    Many documents may share a passage without being similar.  Similar ones
    share four fifths of the longer set and eight ninths of the shorter one, so
    the rarest shingle that they share stands among the first fifth of the
    longer set and, as ``leads`` tells, among the first ninth of the shorter
    one.  ``left`` counts the shingles from this one on that other groups hold,
    too, which are all that two sets can share if it is their first.
    ``before`` is the list that the document stands in just before this one, or
    0.  Whole sets are looked at, whatever their size.
    """
    own = Window.partitionBy("a")
    rarest_first = own.orderBy("holders", "key")
    return (held_elsewhere(groups, F.col("shingles"))
            .withColumns({"before": F.lag("key", 1, 0).over(rarest_first),
                          "left": F.count("*").over(own) - F.row_number().over(rarest_first) + 1})
            .where("5 * left >= 4 * size_a")
            .select("key", "a", "size_a", "label", "before", "left", F.expr("9 * left >= 8 * size_a").alias("leads")))


def pairs_apart(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different groups that the lists of ``rare_lists`` allow to be similar.

    The longer set is ``a``.  Two documents that share several lists in a row
    meet in the first of these.
    """
    shorter = lists.where("leads").select("key", F.col("label").alias("other"), F.col("a").alias("b"),
                                          F.col("size_a").alias("size_b"), F.col("left").alias("left_b"),
                                          F.col("before").alias("other_before"))
    ordered = (F.col("size_a") > F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b")))
    enough = similar(F.least("left", "left_b"), F.col("size_a"), F.col("size_b"), percent)
    first = F.expr("before != other_before or before = 0")
    apart = lists.join(shorter, (lists.key == shorter.key) & (F.col("label") != F.col("other")) & ordered & enough & first)
    return apart.select("a", "b").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar, after a check of their sketches."""
    def side(table: DataFrame, name: str, column: str) -> DataFrame:
        return table.select(F.col("rep").alias(name), F.col(column).alias(f"{column}_{name}"))

    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    both = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    likely = (pairs.join(side(sets, "a", "sketch"), "a").join(side(sets, "b", "sketch"), "b")
              .where(2 * both >= F.size(union)).select("a", "b"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (likely.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
            .where(similar(shared, F.size("shingles_a"), F.size("shingles_b"), percent)).select("a", "b"))


def group_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    Two documents are linked when their sets of shingles of ``words_each``
    words overlap by ``percent`` of their union or more.  ``component_id`` is
    the least id that links lead to, and only that document is kept.  Null,
    empty and blank texts link with nothing.  Rows that repeat an id belong
    together.  A null id is never a group's least id, unless it stands alone.
    ``percent`` must be 80 or more, as candidates are found by what is shared then.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    docs = docs.select("doc_id", "text")
    sketches = saved(sketch_documents(docs, words_each), "sketches")
    classes = saved(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("size"),
                         F.first("sketch").alias("sketch")), "classes")
    candidates = saved(retained_lists(classes), "retained")

    compared = candidates.select(F.col("rep").alias("doc_id")).distinct()
    sets = saved(with_columns(docs.join(compared, "doc_id"), "shingles array<long>",
                              lambda texts: [lists(shingle_sets(texts, words_each))], keep=["doc_id"])
                 .select(F.col("doc_id").alias("rep"), "shingles",
                         F.slice("shingles", 1, SKETCH_SIZE).alias("sketch")), "sets")

    near_size = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    member = candidates.select("key", F.col("rep").alias("a"), F.col("size").alias("size_a"))
    links = None
    for number in range(STAR_ROUNDS):
        # Each document meets the member that leads most of its lists: the one in most company, then any.
        order = -F.col("company") if number == 0 else F.xxhash64("rep", F.lit(number))
        leaders = candidates.groupBy("key").agg(F.min(F.struct(order.alias("order"), "rep", "size")).alias("lead"))
        met = (member.join(leaders, "key").select("a", "size_a", F.col("lead.rep").alias("b"),
                                                    F.col("lead.size").alias("size_b")).where("a != b").where(near_size))
        best = (met.groupBy("a", "b").agg(F.count("*").alias("times")).groupBy("a")
                .agg(F.max(F.struct("times", "b")).alias("best")).select("a", F.col("best.b").alias("b")))
        found = saved(confirmed(best, sets, percent), "stars")
        links = found if links is None else links.union(found)
    labels = connected(links)

    # What is still apart: for each list, pairs of different groups, then the members behind them.
    grouped = (member.join(labels.select(F.col("node").alias("a"), "label"), "a", "left")
               .withColumn("label", F.coalesce("label", "a")))
    split = grouped.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    still_open = grouped.join(split.select("key"), "key").select("a", "size_a", "label").distinct()
    near = saved(in_company(still_open.join(sets.select(F.col("rep").alias("a"), "shingles"), "a")), "open")
    open_lists = saved(rare_lists(near), "rare")
    pairs = pairs_apart(open_lists, percent)
    labels = connected(links.union(saved(confirmed(pairs, sets, percent), "rest")))

    found = (sketches.select("doc_id", "n_shingles", "set_key")
             .join(classes.select("set_key", "rep"), "set_key", "left")
             .join(labels.select(F.col("node").alias("rep"), "label"), "rep", "left"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("label", "rep", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))
