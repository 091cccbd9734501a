"""How far the sources of a language differ in the terms that they use.

Each source's term counts are the leaves of a segment tree over term ids.
Equal subtrees are one node, whichever source they belong to, so the long
stretches of terms that sources lack, or hold equally often, are stored once.
Two sources are compared by walking down both trees together; a pair of nodes
that comes up again is not walked again but counted.

Trees are split below their upper levels: a segment holds a bounded part of
the terms for all sources of a language, and is worked on by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.blocks import LOWER, blocks, flat, joined, span_keys, spans_of
from stockyard.llm.scratch import saved

LETTER = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])
COUNT_BYTES = 4 << 20
WAITING_ROWS = 1 << 19
SEGMENT_TERMS = 4096
SEGMENT_CELLS = 4 << 20
UNIT = 1000
PLUS = 5
ABSENT = -1


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The text of each span."""
    lengths = ends - starts
    offsets = np.append(0, np.cumsum(lengths))
    place = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[place].tobytes())).cast(pa.string())


def first_and_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return first, inverse


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``n`` occurrences of each term in ``docs`` documents of a group; a row without a term for each group."""
    for block in blocks(batches, "text", COUNT_BYTES):
        data, offsets = flat(block.column("text"))
        data = LOWER[data]
        starts, ends, text = spans_of(LETTER[data], offsets)
        codes = [block.column(name).dictionary_encode().indices.to_numpy().astype(np.int64) for name in ("lang", "source")]
        holders, group = first_and_inverse(codes[0] * block.num_rows + codes[1])

        in_text, inverse = first_and_inverse(joined(span_keys(data, starts, ends), text.astype(np.uint64)))
        times = np.bincount(inverse, minlength=len(in_text))
        term, inverse = first_and_inverse(joined(span_keys(data, starts[in_text], ends[in_text]),
                                                 group[text[in_text]].astype(np.uint64)))
        spans = in_text[term]
        owner = pa.array(np.append(text[spans], holders))
        none = np.zeros(len(holders), np.int64)
        yield pa.RecordBatch.from_arrays(
            [block.column("lang").take(owner), block.column("source").take(owner),
             pa.concat_arrays([span_texts(data, starts[spans], ends[spans]), pa.nulls(len(holders), pa.string())]),
             pa.array(np.append(np.bincount(inverse, times, len(term)).astype(np.int64), none)),
             pa.array(np.append(np.bincount(inverse, minlength=len(term)), none))],
            names=["lang", "source", "term", "n", "docs"])


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a task's texts, added up over blocks before they leave the task."""
    waiting, rows = [], 0
    for batch in count_terms(batches):
        waiting, rows = waiting + [batch], rows + batch.num_rows
        if rows > WAITING_ROWS:
            yield from added(waiting)
            waiting, rows = [], 0
    if waiting:
        yield from added(waiting)


def added(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    sums = (pa.Table.from_batches(batches).group_by(["lang", "source", "term"], use_threads=False)
            .aggregate([("n", "sum"), ("docs", "sum")]))
    return sums.rename_columns(["lang", "source", "term", "n", "docs"]).to_batches(max_chunksize=1 << 16)


def share(count: Column, total: Column) -> Column:
    """A term's smoothed share of a group's terms, in billionths, plus one."""
    scaled = F.lit(UNIT ** 3).cast("decimal(10,0)") * (count + PLUS).cast("decimal(20,0)")
    return 1 + F.call_function("div", scaled, total.cast("decimal(20,0)"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays: a long division by thousands, which stays exact in 64 bits; absent terms have none."""
    totals = np.maximum(totals, 1)
    rest, result = counts + PLUS, np.zeros(len(counts), np.int64)
    for _ in range(3):
        result = result * UNIT + rest * UNIT // totals
        rest = rest * UNIT % totals
    return np.where(counts == ABSENT, 0, 1 + result)


def grow_trees(leaves: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The counts that leaves stand for, the two children of every node by level, and each row's root.

    Equal subtrees of any rows are the same node.
    """
    counts, nodes = np.unique(leaves, return_inverse=True)
    nodes, levels = nodes.reshape(leaves.shape), []
    while nodes.shape[1] > 1:
        size = int(nodes.max()) + 1
        children, above = np.unique(nodes[:, 0::2] * size + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack([children // size, children % size]))
        nodes = above.reshape(nodes.shape[0], -1)
    return counts, levels, nodes[:, 0]


def distances(leaves: np.ndarray, totals: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each row the distances of the shares of all later rows from its own."""
    counts, levels, roots = grow_trees(leaves)
    for row in range(len(roots) - 1):
        other = np.arange(row + 1, len(roots))
        mine, theirs, times = np.full(len(other), roots[row]), roots[other], np.ones(len(other), np.int64)
        for children in reversed(levels):
            other = np.tile(other, 2)
            mine, theirs = children[:, mine].reshape(-1), children[:, theirs].reshape(-1)
            size = int(max(mine.max(), theirs.max())) + 1
            first, inverse = first_and_inverse((other * size + mine) * size + theirs)
            times = np.bincount(inverse, np.tile(times, 2), len(first)).astype(np.int64)
            other, mine, theirs = other[first], mine[first], theirs[first]
        apart = np.abs(shares(counts[mine], np.full(len(mine), totals[row])) - shares(counts[theirs], totals[other]))
        result = np.zeros(len(roots), np.int64)
        np.add.at(result, other, times * apart)
        yield row, result[row + 1:]


def compare_segment(key: tuple, counts: pa.Table, segment: pa.Table) -> pa.Table:
    """Distances between all sources of a language over one segment of its terms."""
    members = segment.column("members")[0].as_py()
    sources, totals = [m["source"] for m in members], np.array([m["total"] for m in members], np.int64)
    width = segment.column("terms")[0].as_py()
    leaves = np.full((len(sources), 1 << max(width - 1, 0).bit_length()), ABSENT, np.int64)
    leaves[:, :width] = 0
    row = {source: i for i, source in enumerate(sources)}
    rows = np.array([row[source] for source in counts.column("source").to_pylist()], np.int64)
    leaves[rows, counts.column("place").to_numpy()] = counts.column("n").to_numpy()
    found = [(sources[a], sources[a + 1 + i], value) for a, values in distances(leaves, totals)
             for i, value in enumerate(values.tolist())]
    left, right, value = zip(*found) if found else ((), (), ())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(left), pa.string()), "source": pa.array(left, pa.string()),
                     "item": pa.array(right, pa.string()), "value": pa.array(value, pa.int64())})


def audit_sources(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Which sources of a language differ most, and by which terms each stands out.

    Terms are runs of letters, A-Z in lower case; a language keeps those that
    occur in ``least_docs`` of its documents.  A source's share of a term is
    smoothed and counted in billionths.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: each other source, by the sum of differences over all terms;
    * part ``term``: the ``most_terms`` terms with the greatest surplus over the language as a whole.

    Null texts, languages and sources count as empty.  A source without any
    term is compared like all others; all values are 0 in a language that keeps no term.
    """
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")]
    found = docs.select(*text).mapInArrow(add_up, "lang string, source string, term string, n long, docs long")
    counts = saved(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")

    kept = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least_docs).drop("docs"))
    segment_terms = F.least(F.lit(SEGMENT_TERMS), F.ceil(F.lit(SEGMENT_CELLS) / F.col("sources")))
    langs = saved(counts.where("term is null").groupBy("lang").agg(F.count("*").alias("sources"))
                  .join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_n")), "lang", "left")
                  .na.fill(0, ["terms", "lang_n"])
                  .select("lang", "terms", (F.col("lang_n") + PLUS * F.col("terms")).alias("lang_total"),
                          F.greatest(F.lit(1), F.ceil(F.col("terms") / segment_terms)).alias("segments")), "languages")
    segment = F.pmod(F.xxhash64("term"), F.col("segments"))
    place = F.row_number().over(Window.partitionBy("lang", "segment").orderBy("term")) - 1
    terms = kept.join(langs, "lang").withColumn("segment", segment).withColumn("place", place)
    known = saved(counts.select("lang", "source", "term", "n")
                  .join(terms.select("lang", "term", "lang_n", "lang_total", "segment", "place"), ["lang", "term"]), "known")

    groups = (counts.where("term is null").select("lang", "source")
              .join(known.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
              .join(langs, "lang")
              .withColumn("total", F.coalesce("n", F.lit(0)) + PLUS * F.col("terms")))
    groups = saved(groups.select("lang", "source", "total", "segments"), "groups")

    surplus = share(F.col("n"), F.col("total")) - share(F.col("lang_n"), F.col("lang_total"))
    standing_out = (known.join(groups, ["lang", "source"])
                    .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), surplus.alias("value"))
                    .where("value > 0"))

    members = groups.groupBy("lang", "segments").agg(F.collect_list(F.struct("source", "total")).alias("members"))
    widths = known.groupBy("lang", "segment").agg((F.max("place") + 1).alias("terms"))
    segments = (members.withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), F.col("segments") - 1)))
                .join(widths, ["lang", "segment"], "left")
                .select("lang", "segment", "members", F.coalesce("terms", F.lit(0)).alias("terms")))
    apart = (known.select("lang", "segment", "source", "place", "n").groupBy("lang", "segment")
             .cogroup(segments.groupBy("lang", "segment"))
             .applyInArrow(compare_segment, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = apart.unionByName(apart.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = both.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).cast("int")
    return (pairs.withColumn("rank", rank)
            .unionByName(standing_out.withColumn("rank", rank).where(F.col("rank") <= most_terms)))
