"""Encoding equals that of the tiktoken library, and decoding gives the bytes back."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from stockyard.llm import byte_pairs
from tests.llm.samples import documents, made_up_texts


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def vocabulary(request):
    return byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_ids_equal_the_library_and_decode_to_the_text(spark, vocabulary):
    draw = random.Random(5)
    texts = made_up_texts(80) + ["".join(draw.choices("abé 1\n.'s", k=60)) for _ in range(200)]
    texts += ["a" * 2001, " " * 999 + "x", "abab" * 300, "<|endoftext|> it's"]
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={token: i for i, token in enumerate(vocabulary.tokens)})
    docs = documents(spark, texts)
    rows = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    at_once = byte_pairs.encode_and_decode(docs, vocabulary).orderBy("doc_id").collect()
    assert [(row.token_ids, row.decoded, row.n_words) for row in at_once] == [
        (row.token_ids, row.decoded, row.n_words) for row in rows]
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        assert row.token_ids == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
        assert row.n_words == "kept as it is"


def test_no_documents(spark, vocabulary):
    assert byte_pairs.encode_texts(documents(spark, []), vocabulary).count() == 0


def test_rank_file_with_a_gap_is_refused(scratch_dir):
    path = os.path.join(scratch_dir, "gap.tiktoken")
    with open(path, "w") as file:
        file.write("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        byte_pairs.read_vocabulary(path)
