"""Byte-level BPE encoding and decoding by replaying merges over many documents at once.

A task splits its documents into pieces and keeps each distinct piece once.
An index leads from each possible merge to the places where its pair of tokens
stands.  Merges are applied in the order of their ranks, each to all of its
places, and only the pairs beside a merged one are looked up again.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stockyard.llm.blocks import with_columns

#: How the public 50k-token byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TASK_BYTES = 4 << 20
LOOK_UP_PLACES = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by rank; ``pairs`` holds left << 32 | right, sorted, and ``merges`` what each pair becomes.

    ``early`` marks tokens that can join a neighbour into a token of lower rank.
    """

    tokens: list[bytes]
    bytes_to_ids: np.ndarray
    pairs: np.ndarray
    merges: np.ndarray
    early: np.ndarray

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or -1."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), self.pairs.size - 1)
        return np.where(self.pairs[at] == key, self.merges[at], -1)


def read_vocabulary(path: str) -> Vocabulary:
    """A rank file: a base64 token and its rank on each line, for ranks 0, 1, 2 and so on."""
    with open(path, "rb") as file:
        lines = sorted((int(line.split()[1]), base64.b64decode(line.split()[0])) for line in file if line.strip())
    tokens = [token for _, token in lines]
    if [rank for rank, _ in lines] != list(range(len(lines))) or not {bytes([b]) for b in range(256)} <= {*tokens}:
        raise ValueError(f"{path} needs ranks from 0 without gaps and a token for every byte")
    ids = {token: rank for rank, token in enumerate(tokens)}
    found = sorted((ids[token[:cut]] << 32 | ids[token[cut:]], rank) for rank, token in enumerate(tokens)
                   for cut in range(1, len(token)) if token[:cut] in ids and token[cut:] in ids)
    pairs, merges = (np.array(x, np.int64) for x in zip(*found))
    early = np.zeros(len(tokens), bool)
    for part in (pairs >> 32, pairs & 0xFFFFFFFF):
        early[part[part > merges]] = True
    return Vocabulary(tokens, np.array([ids[bytes([b])] for b in range(256)]), pairs, merges, early)


def in_order(places: np.ndarray) -> np.ndarray:
    """The places sorted, each once."""
    places = np.sort(places)
    return places[np.append(True, places[1:] != places[:-1])]


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and where each piece's ids start (and the last ends)."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    bounds = np.cumsum([0, *map(len, pieces)])
    token = vocabulary.bytes_to_ids.astype(np.int32)[data]
    after, before = np.arange(1, data.size + 1, dtype=np.int32), np.arange(-1, data.size - 1, dtype=np.int32)
    after[bounds[1:] - 1] = -1
    before[bounds[:-1]] = -1
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), np.diff(bounds))
    merge = np.full(data.size, -1, np.int32)
    places: dict[int, list[np.ndarray]] = defaultdict(list)
    ranks: list[int] = []

    def look_up(at: np.ndarray) -> None:
        """Set the merge of the pair that starts at each place, and index the places by it."""
        merge[at] = -1
        at = at[after[at] >= 0]
        merge[at] = vocabulary.merge_of(token[at], token[after[at]])
        at = at[merge[at] >= 0]
        if not at.size:
            return
        at = at[np.argsort(merge[at], kind="stable")]
        starts = np.flatnonzero(np.append(True, np.diff(merge[at]) != 0))
        for rank, part in zip(merge[at[starts]].tolist(), np.split(at, starts[1:])):
            if rank not in places:
                heapq.heappush(ranks, rank)
            places[rank].append(part)

    for start in range(0, data.size, LOOK_UP_PLACES):
        look_up(np.arange(start, min(start + LOOK_UP_PLACES, data.size), dtype=np.int32))
    while ranks:
        rank = heapq.heappop(ranks)
        found = places.pop(rank)
        at = in_order(np.concatenate(found))
        at = at[merge[at] == rank]
        if not at.size:
            continue
        # Of pairs that overlap, the leftmost merges first, so every second one of a chain does.
        number = np.arange(at.size)
        chained = np.append(False, after[at[:-1]] == at[1:])
        first = (number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0
        if vocabulary.early[rank]:
            first = np.append(True, piece[at[1:]] != piece[at[:-1]])
            if not first.all():
                places[rank].append(at[~first])
                heapq.heappush(ranks, rank)
        at = at[first]
        gone = after[at]
        token[at], token[gone], merge[gone] = rank, -1, -1
        after[at] = after[gone]
        kept = after[at] >= 0
        before[after[at[kept]]] = at[kept]
        left = before[at]
        look_up(in_order(np.concatenate([left[left >= 0], at])))

    alive = token >= 0
    counts = np.bincount(piece[alive], minlength=len(pieces))
    return token[alive], np.concatenate([[0], np.cumsum(counts)])


def slices(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``starts``, one after the other."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return values[shift + np.arange(shift.size)]


def encoder(docs: DataFrame, vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """What turns texts into lists of token ids within the tasks of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    find = regex.compile(SPLIT_PATTERN).findall

    def encode(texts: pa.Array) -> pa.Array:
        number: dict[str, int] = defaultdict(lambda: len(number))
        in_text = [np.fromiter(map(number.__getitem__, find(text.as_py() or "")), np.int32) for text in texts]
        distinct = [piece.encode() for piece in number]
        number.clear()
        ids, bounds = encode_pieces(distinct, shared.value)
        pieces, lengths = np.concatenate(in_text), np.diff(bounds)
        values = slices(ids.astype(np.int32), bounds[pieces], lengths[pieces])
        counts = [int(lengths[part].sum()) for part in in_text]
        ends = np.cumsum([0, *counts]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    return encode


def decoder(docs: DataFrame, vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """What turns lists of token ids back into bytes within the tasks of ``docs``."""
    lengths = np.array([len(token) for token in vocabulary.tokens])
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.frombuffer(b"".join(vocabulary.tokens), np.uint8), np.cumsum(lengths) - lengths, lengths))

    def decode(lists: pa.Array) -> pa.Array:
        data, starts, lengths = shared.value
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        rows = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        ends = np.append(0, np.cumsum(lengths[ids]))[rows]
        decoded = slices(data, starts[ids], lengths[ids])
        return pa.Array.from_buffers(pa.binary(), len(lists), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(decoded)])

    return decode


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, without special tokens; null and empty texts have none."""
    encode = encoder(docs, vocabulary)
    return with_columns(docs, "token_ids array<int>", lambda texts: [encode(texts)], text_col, most_bytes=TASK_BYTES)


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its token ids stand for; null ids give no bytes."""
    decode = decoder(encoded, vocabulary)
    return with_columns(encoded, "decoded binary", lambda ids: [decode(ids)], ids_col, most_bytes=TASK_BYTES // 2)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and, in place of the text, the bytes that they decode to (``decoded``).

    The same as :func:`encode_texts` and then :func:`decode_tokens`, but rows go through Python once.
    """
    encode, decode = encoder(docs, vocabulary), decoder(docs, vocabulary)

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = encode(texts)
        return [ids, decode(ids)]

    return with_columns(docs, "token_ids array<int>, decoded binary", compute, text_col,
                        keep=[c for c in docs.columns if c != text_col], most_bytes=TASK_BYTES)
