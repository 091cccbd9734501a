"""Counts that quality rules look at, for whole texts, and exact quantiles of a column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.blocks import SPACE, flat, joined, span_keys, spans_of, totals

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_marks", "n_distinct_words")
COUNT_COLUMNS = ", ".join(f"{name} long" for name in COUNTS)

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITAL = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def repeated(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once in its text, and whether it occurred there before."""
    again, before = np.zeros(keys.size, bool), np.zeros(keys.size, bool)
    if keys.size:
        keys = joined(text.astype(np.uint64), keys)
        order = np.argsort(keys)
        starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        lengths = np.diff(np.append(starts, keys.size))
        again[order] = np.repeat(lengths > 1, lengths)
        before[:] = again
        before[np.minimum.reduceat(order, starts)] = False
    return again, before


def rule_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text.

    Words are runs of bytes other than white space; ``word_chars`` counts their
    characters.  ``n_dup_lines`` counts lines with a word that equal an earlier
    line, ``n_repeat_words`` the words inside three-word windows that the text
    holds twice or more.  A null or empty text has zeros.
    """
    data, offsets = flat(texts)
    n = offsets.size - 1
    starts, ends, text = spans_of(~SPACE[data], offsets)
    words = span_keys(data, starts, ends)
    owner = np.repeat(np.arange(n), np.diff(offsets))

    within = np.flatnonzero(text[2:] == text[:-2]) if text.size > 2 else np.zeros(0, np.int64)
    windows = joined(joined(words[within], words[within + 1]), words[within + 2])
    again, _ = repeated(text[within], windows)
    twice = within[again]
    in_repeat = np.zeros(words.size, bool)
    for step in range(3):
        in_repeat[twice + step] = True

    line_starts, line_ends, line_text = spans_of(data != 10, offsets)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[worded], line_ends[worded], line_text[worded]
    _, dup_line = repeated(line_text, span_keys(data, line_starts, line_ends))
    _, known_word = repeated(text, words)

    character = ~SPACE[data] & ((data & 0xC0) != 0x80)
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": totals(character, owner, n),
        "n_symbols": totals(SYMBOL[data], owner, n),
        "n_dup_lines": totals(dup_line, line_text, n),
        "n_repeat_words": totals(in_repeat, text, n),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_capitals": totals(CAPITAL[data], owner, n),
        "n_marks": totals(MARK[data], owner, n),
        "n_distinct_words": totals(~known_word, text, n),
    }


#: What rules and models look at: shares that don't depend on a text's length.
SHARES = ("symbols", "repeats", "duplicate lines", "capitals", "marks", "word length", "new words")


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of SHARES per text; a text without words has zeros."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    return np.column_stack([
        counts["n_symbols"] / chars,
        counts["n_repeat_words"] / words,
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["n_capitals"] / chars,
        counts["n_marks"] / chars,
        counts["word_chars"] / words,
        counts["n_distinct_words"] / words,
    ])


def quantile(values: DataFrame, share: float, bins: int = 1000) -> float:
    """The exact ``share`` quantile of a column of finite numbers, between two values where it falls there.

    Each pass counts the values in equal bins and goes on with the bin that
    holds the wanted one, so no task ever sorts or holds all values.
    """
    x = F.col(values.columns[0])
    low, high, rows = values.agg(F.min(x), F.max(x), F.count(x)).first()
    place = share * (rows - 1)
    left = int(place)
    while low < high:
        number = F.least(F.floor((x - F.lit(low)) / F.lit(high - low) * bins), F.lit(bins - 1))
        counted = values.where(x.between(low, high)).groupBy(number.alias("bin")).agg(F.min(x), F.max(x), F.count(x))
        for _, low, high, inside in sorted(counted.collect()):
            if left < inside:
                break
            left -= inside
    up_to, above = values.agg(F.count_if(x <= low), F.min(F.when(x > low, x))).first()
    following = low if up_to > int(place) + 1 or above is None else above
    return low if following == low else (int(place) + 1 - place) * low + (place - int(place)) * following
