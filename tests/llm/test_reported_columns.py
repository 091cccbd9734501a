"""What jobs report, counts and digests included, against plain Python over the same small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
import tiktoken

from stockyard.llm import byte_pairs, queries
from tests.llm.samples import documents, made_up_texts

ITEM_IDS = [2, 10, 7, 30, 4, 5]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, scratch_dir):
    """The folder, the documents' texts by id, and the items' texts."""
    draw = random.Random(12)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))

    items = [prose(14), prose(10), prose(4), "", None, prose(25)]
    passage = prose(40)
    texts = made_up_texts(40) + [
        f"{prose(30)} {items[0].upper()}, {prose(5)} {items[0]}", f"{items[1]} {passage}", f"{prose(20)} {passage} {items[2]}",
        items[2], " ".join(items[5].split()[3:16]), " ".join(items[5].split()[3:12]), f"{items[1]}\n{items[5]}",
        f"é{passage}ü{passage[:150]}"]
    folder = os.path.join(scratch_dir, "reported-columns")
    documents(spark, texts).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*zip(ITEM_IDS, items)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def test_repeated_passages(spark, tables):
    folder, texts, _ = tables
    seen, expected = set(), []
    for number, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone[start:start + 100] = [True] * 100
            seen.add(window)
        spans = sum(cut and not before for cut, before in zip(gone, [False, *gone]))
        kept = bytes(byte for byte, cut in zip(data, gone) if not cut)
        expected.append((number, len(data), sum(gone), spans, sha256(kept)))
    assert sum(spans > 1 for *_, spans, _ in expected) and sum(spans == 0 for *_, spans, _ in expected)
    rows = queries.remove_repeated_passages(spark, folder).orderBy("doc_id")
    assert [tuple(row) for row in rows.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()] == expected


def test_benchmark_passages(spark, tables):
    folder, texts, items = tables

    def words(text: str | None) -> list[bytes]:
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())

    windows: dict[tuple[bytes, ...], set[str]] = {}
    for item_id, text in zip(ITEM_IDS, items):
        said = words(text)
        for start in range(max(len(said) - 9, 1) if said else 0):
            windows.setdefault(tuple(said[start:start + 10]), set()).add(str(item_id))
    expected = []
    for number, text in enumerate(texts):
        said, hit, found = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for start in range(len(said) - size + 1):
                if ids := windows.get(tuple(said[start:start + size])):
                    hit |= {*range(start, start + size)}
                    found |= ids
        expected.append((number, len(said), len(hit), len(found), sha256(",".join(sorted(found)).encode()), bool(hit)))
    assert {found for _, _, _, found, _, _ in expected} == {0, 1, 2}
    rows = queries.find_benchmark_passages(spark, folder).orderBy("doc_id")
    assert [tuple(row) for row in rows.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
            .collect()] == expected


def test_token_digests(spark, tables):
    folder, texts, _ = tables
    vocabulary = queries.read_rank_file()
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={token: i for i, token in enumerate(vocabulary.tokens)})
    expected = []
    for number, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        expected.append((number, len(ids), sha256(",".join(map(str, ids)).encode()), sha256((text or "").encode())))
    rows = queries.tokenize_documents(spark, folder).orderBy("doc_id")
    assert [tuple(row) for row in rows.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()] == expected
