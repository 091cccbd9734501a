"""Texts as flat byte arrays, for vectorised work inside Spark tasks.

Spark hands a task Arrow batches of rows.  The helpers here cut them into
blocks of a bounded number of text bytes and look at all texts of a block at
once: where words and lines lie, and a 64-bit key for each, equal for equal
bytes on every machine.  A null text counts as an empty one throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

BLOCK_BYTES = 2 << 20

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that close inputs get unrelated outputs (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of what ``left`` stands for followed by what ``right`` stands for."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


BYTE_KEYS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text starts (and the last ends)."""
    array = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str | int,
           most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``most_bytes`` of a text or list column; no row is cut."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        number = np.cumsum(sizes + 1) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def spans_of(kept: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each run of kept bytes; no run crosses two texts."""
    first = np.zeros(kept.size + 1, bool)
    first[offsets] = True
    before, after = np.empty(kept.size, bool), np.empty(kept.size, bool)
    before[:1], before[1:] = False, kept[:-1]
    after[-1:], after[:-1] = False, kept[1:]
    starts = np.flatnonzero(kept & (~before | first[:-1]))
    ends = np.flatnonzero(kept & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def span_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of each span's bytes; spans hold a byte at least."""
    if not starts.size:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.full(lengths.max(), 0xD1342543DE82EF95, np.uint64).cumprod()
    values = BYTE_KEYS[data[place + np.repeat(starts, lengths)]] * powers[place]
    return mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def totals(values: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """The sum of ``values`` (or of true values) over each text, as whole numbers."""
    return np.bincount(text, weights=values, minlength=n_texts).astype(np.int64)


def with_columns(docs: DataFrame, added: str, compute: Callable[[pa.Array], list[pa.Array]],
                 text_col: str = "text", keep: list[str] | None = None,
                 most_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row of ``docs`` with the columns that ``compute`` makes from its text.

    ``added`` declares them ("n long, score double").  They replace columns of
    the same name, whatever its case.  ``keep`` lists the columns to carry on
    (all, when it is not given).  Rows keep their number and order.
    ``compute`` gets about ``most_bytes`` of text at a time.
    """
    new = _parse_datatype_string(added)
    taken = {name.lower() for name in new.names}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    carried = [F.col(f"`{c}`") for c in kept]
    if text_col in kept:  # the text travels once
        place = kept.index(text_col)
    else:
        place = len(kept)
        carried.append(F.col(text_col).alias("text to read"))
    source = docs.select(*carried)
    schema = StructType([source.schema[c] for c in kept] + new.fields)

    def run(batches):
        for block in blocks(batches, place, most_bytes):
            made = compute(block.column(place))
            columns = [block.column(i) for i in range(len(kept))] + made
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        pa.default_memory_pool().release_unused()  # Spark keeps the process for later tasks

    return source.mapInArrow(run, schema)
