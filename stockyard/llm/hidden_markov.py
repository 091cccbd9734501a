"""A hidden Markov language model over whole texts.

A text is a walk through hidden states.  Each state prefers some kinds of words,
told apart by their endings, and within a kind words keep their corpus shares.
Transition and preference counts come from Baum-Welch passes over all training
texts, summed across partitions, until the texts get no likelier.  The forward recursion, rescaled at each word,
gives the exact chance of a text over all walks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.blocks import LOWER, SPACE, blocks, flat, mixed, span_keys, spans_of, with_columns
from stockyard.llm.scratch import saved

STATES = 6
#: Kinds of words; kind 0 is the end of a text.
KINDS = 2048
#: Long texts are trained on in pieces of so many words, all pieces of a block side by side.
PIECE = 256
PIECE_TOKENS = 1 << 17
#: Training ends when a pass adds no more than this to the log10 chance of a token.
SETTLED = 1e-5
#: So many of the most frequent words are looked up inside each task; the others meet their counts in a join.
FREQUENT = 20_000


@dataclass(frozen=True)
class Model:
    start: np.ndarray      # state
    moves: np.ndarray      # state, next state
    kinds: np.ndarray      # kind, state

    def __post_init__(self):
        for values, axis in ((self.start, 0), (self.moves, 1), (self.kinds, 0)):
            values /= values.sum(axis=axis, keepdims=True)


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key and kind of each lower-cased word, and where each text's words start (and the last end)."""
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends, text = spans_of(~SPACE[data], offsets)
    ending = np.zeros(starts.size, np.uint64)
    for back in (1, 2, 3):
        ending = ending << np.uint64(8) | np.where(ends - back >= starts, data[np.maximum(ends - back, 0)], 0).astype(np.uint64)
    kind = (mixed(ending) % np.uint64(KINDS - 1)).astype(np.int64) + 1
    return span_keys(data, starts, ends), kind, np.searchsorted(text, np.arange(offsets.size))


def with_ends(kind: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kinds with an end after each text, and where each text starts."""
    return np.insert(kind, bounds[1:], 0), bounds + np.arange(bounds.size)


def steps(starts: np.ndarray, lengths: np.ndarray):
    """The places of all sequences' first, second, third ... tokens; ``lengths`` must fall."""
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right") if lengths.size else []
    for step, n in enumerate(active):
        yield starts[:n] + step


def log_chances(model: Model, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log10 of the chance of each whole sequence of kinds, by the scaled forward recursion."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    total, ahead = np.zeros(lengths.size), np.tile(model.start, (lengths.size, 1))
    for at in steps(bounds[:-1][order], lengths[order]):
        now = ahead[:at.size] * model.kinds[tokens[at]]
        scale = now.sum(axis=1)
        total[order[:at.size]] += np.log10(scale)
        ahead = (now / scale[:, None]) @ model.moves
    return total


def expected_counts(model: Model, tokens: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], float]:
    """How often the sequences are expected to start in, move between and speak from each state.

    Also the log10 of the chance of all pieces that they are read in.
    """
    log_chance = 0.0
    counts = [np.zeros_like(x) for x in (model.start, model.moves, model.kinds)]
    sizes = np.diff(bounds)
    pieces = -(-sizes // PIECE)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(bounds[:-1], pieces) + number * PIECE
    lengths = np.minimum(np.repeat(bounds[1:], pieces) - starts, PIECE)
    order = np.argsort(-lengths, kind="stable")
    groups = np.cumsum(lengths[order]) // PIECE_TOKENS
    for part in np.split(order, np.flatnonzero(np.diff(groups)) + 1):
        places = list(steps(starts[part], lengths[part]))
        forward, scales, ahead = [], [], np.tile(model.start, (part.size, 1))
        for at in places:
            now = ahead[:at.size] * model.kinds[tokens[at]]
            scale = now.sum(axis=1, keepdims=True)
            forward.append(now / scale)
            scales.append(scale)
            ahead = forward[-1] @ model.moves
        log_chance += sum(float(np.log10(scale).sum()) for scale in scales)
        after = np.ones((0, STATES))
        shares = [None] * len(places)
        for step in range(len(places) - 1, -1, -1):
            at = places[step]
            back = np.ones((at.size, STATES))
            if after.size:
                counts[1] += (forward[step][:len(after)].T @ after) * model.moves
                back[:len(after)] = after @ model.moves.T
            shares[step] = forward[step] * back
            after = model.kinds[tokens[at]] * back / scales[step]
        if places:
            counts[0] += shares[0].sum(axis=0)
            spoken, share = tokens[np.concatenate(places)], np.concatenate(shares)
            for state in range(STATES):
                counts[2][:, state] += np.bincount(spoken, share[:, state], minlength=KINDS)
    return counts, log_chance


def save_kinds(texts: DataFrame) -> DataFrame:
    """``kinds`` of each text's words and its end, two bytes each, so that passes don't read words again."""
    def read(batches):
        for block in blocks(batches, "text"):
            _, kind, bounds = read_words(block.column("text"))
            tokens, bounds = with_ends(kind, bounds)
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), block.num_rows, [
                None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(tokens.astype(np.uint16))])], names=["kinds"])

    return saved(texts.select("text").mapInArrow(read, "kinds binary"), "kinds")


def baum_welch(texts: DataFrame, model: Model) -> tuple[Model, float]:
    """One pass: expected counts of every text of ``save_kinds``, summed over all partitions.

    Also the log10 chance of a token by the model that the pass began with.
    """
    sizes = [STATES, STATES ** 2, KINDS * STATES, 1]

    def count(batches):
        total = np.zeros(sum(sizes))
        for block in blocks(batches, "kinds"):
            data, offsets = flat(block.column("kinds"))
            counts, log_chance = expected_counts(model, data.view(np.uint16), offsets // 2)
            total += np.concatenate([*(c.ravel() for c in counts), [log_chance]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], names=["place", "n"])

    rows = texts.mapInArrow(count, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(sum(sizes))
    total[rows["place"].to_numpy(np.int64)] = rows["n"].to_numpy(float)
    start, moves, kinds, log_chance = np.split(total, np.cumsum(sizes)[:-1])
    return (Model(start + 0.1, moves.reshape(STATES, STATES) + 0.1, kinds.reshape(KINDS, STATES) + 0.01),
            float(log_chance[0]) / max(kinds.sum(), 1))


def train(texts: DataFrame) -> Model:
    """Pass over all texts until their likelihood settles."""
    random = np.random.default_rng(11)
    model = Model(np.ones(STATES), np.ones((STATES, STATES)) + 20 * np.eye(STATES), random.uniform(0.5, 1.5, (KINDS, STATES)))
    kinds, before, now = save_kinds(texts), -np.inf, -np.finfo(float).max
    while now - before > SETTLED:
        before = now
        model, now = baum_welch(kinds, model)
    return model


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its 64-bit key), ``kind`` and ``n`` over all texts."""
    def count(batches):
        for block in blocks(batches, "text"):
            words, kind, _ = read_words(block.column("text"))
            words, first, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words.view(np.int64), kind[first], n)],
                                             names=["word", "kind", "n"])

    return (texts.select("text").mapInArrow(count, "word long, kind long, n long")
            .groupBy("word", "kind").agg(F.sum("n").alias("n")))


def score_texts(docs: DataFrame, held_out: str) -> DataFrame:
    """Score every text by a model of the texts for which the condition ``held_out`` is not true.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that the training texts hold), ``train_tokens``,
    ``base_score`` (log10 chance by smoothed word shares alone) and ``score``
    (log10 chance by the model).  Null and empty texts are an end only.
    Repeated rows get equal scores.  Without training texts all words are
    unknown.  Words are told apart by 64-bit keys.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
                       F.xxhash64("doc_id", "text").alias("row"))
    texts = docs.where("not held_out")
    model = train(texts)
    counts = saved(count_words(texts), "words")
    ends = texts.count()
    by_kind = counts.groupBy("kind").agg(F.count("*").alias("words"), F.sum("n").alias("n")).toPandas()
    train_tokens = int(by_kind["n"].sum()) + ends
    distinct = int(by_kind["words"].sum()) + (ends > 0)
    base_total = np.log10(train_tokens + 0.5 * (distinct + 1))
    # A kind's chances cover its known words and one unknown word.
    of_kind = np.full(KINDS, 0.5)
    of_kind[by_kind["kind"].to_numpy(np.int64)] += (by_kind["n"] + 0.5 * by_kind["words"]).to_numpy(float)
    of_kind = np.log10(of_kind)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word")
    frequent, weight = top["word"].to_numpy(np.int64), np.log10(top["n"].to_numpy(float) + 0.5)

    def look_up(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not frequent.size:
            return np.zeros(words.size, bool), np.zeros(words.size, np.int64)
        at = np.minimum(np.searchsorted(frequent, words), frequent.size - 1)
        return frequent[at] == words, at

    def compute(texts: pa.Array) -> list[pa.Array]:
        words, kind, bounds = read_words(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        found, at = look_up(words.view(np.int64))
        shares = np.bincount(text[found], weight[at[found]], len(texts)) if found.any() else np.zeros(len(texts))
        spoken = log_chances(model, *with_ends(kind, bounds)) - np.bincount(text, of_kind[kind], len(texts))
        return [pa.array(np.diff(bounds) + 1), pa.array(np.bincount(text[found], minlength=len(texts))),
                pa.array(shares), pa.array(spoken)]

    def rare(batches):
        for block in blocks(batches, "text"):
            words, _, bounds = read_words(block.column("text"))
            words = words.view(np.int64)
            row = np.repeat(block.column("row").to_numpy(), np.diff(bounds))
            left = ~look_up(words)[0]
            yield pa.RecordBatch.from_arrays([pa.array(row[left]), pa.array(words[left])], names=["row", "word"])

    scored = with_columns(docs, "n_tokens long, frequent_known long, frequent_sum double, spoken double", compute,
                          keep=["doc_id", "held_out", "row"])
    rest = (docs.select("text", "row").mapInArrow(rare, "row long, word long").join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum")))
    copies = F.count("*").over(Window.partitionBy("row"))
    both = scored.withColumn("copies", copies).join(rest, "row", "left")
    in_words = F.col("frequent_sum") + F.coalesce(F.col("rare_sum") / F.col("copies"), F.lit(0.0))
    known = F.col("frequent_known") + F.coalesce((F.col("rare_known") / F.col("copies")).cast("long"), F.lit(0))
    return both.select(
        "doc_id", "held_out", "n_tokens", (known + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (in_words + float(np.log10(ends + 0.5)) - F.col("n_tokens") * float(base_total)).alias("base_score"),
        (in_words + F.col("spoken")).alias("score"))
