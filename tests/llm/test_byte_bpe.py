"""Byte-level BPE: ids equal those of a public tokenizer library, and decoding inverts encoding."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from semlake.llm.byte_bpe import Vocabulary, token_digests

RANK_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "'s", "'re", "don't", "I'll", " ", "  ", "\n", "\t", "\r\n", "\x1c", "　", "a", "Zoë", "!", "?!", "42", "٣",
         "漢字", "😀", "word", " the", "é", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(RANK_FILE, "rb") as file:
        return Vocabulary(file.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("peer", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_random_mixtures_encode_as_the_library_does(vocabulary, library):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, vocabulary.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert vocabulary.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 50_001, "aab" * 9000, " " * 9000 + "x", "".join(random.Random(1).choices("etaoinsh", k=40_000))])
def test_very_long_pre_tokens(vocabulary, library, text):
    assert np.frombuffer(vocabulary.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_digests_of_odd_documents(spark, library):
    texts = [None, "", "same", "same", "long text " * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    for row in token_digests(docs, RANK_FILE).collect():
        text = texts[row["doc_id"]] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert token_digests(docs.limit(0), RANK_FILE).count() == 0
