"""Repeated passages: against a dictionary of every 200-byte string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from semlake.llm import passages


def make_texts(rng: random.Random) -> list[str | None]:
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (30, 45, 70, 200)]
    texts: list[str | None] = [None, "", "short", "a" * 700, "ab" * 300, "x" * 199, "y" * 200, "y" * 200]
    for _ in range(60):
        parts = [prose(rng.randint(0, 60)) for _ in range(3)] + rng.choices(shared, k=2)
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    return texts + texts[20:24]


def expected(texts: list[str | None]) -> dict[int, tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    rows = {}
    for doc_id, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = len([1 for run in bytes(gone).split(b"\0") if run])
        rows[doc_id] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return rows


@pytest.mark.parametrize(("task_phrases", "piece"), [(40_000, 1 << 20), (5, 1 << 9)])
def test_removals_equal_brute_force(spark, monkeypatch, task_phrases, piece):
    """Also with tasks so small that phrases count as crowded, and texts parsed in pieces."""
    monkeypatch.setattr(passages, "TASK_PHRASES", task_phrases)
    texts = make_texts(random.Random(4))
    if piece < 1 << 20:
        # The parser itself, as workers have their own copy of its settings.
        monkeypatch.setattr(passages, "PIECE", piece)
        text = texts[30].encode() * 3
        starts = [i for found in passages.phrases(text) for a, b in zip(found["first"], found["last"], strict=True) for i in range(a, b + 1)]
        assert starts == list(range(len(text) - 199))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("clash"))
    rows = passages.passage_removals(docs).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected(texts)


def test_suffixes_are_in_the_order_of_their_bytes():
    text = bytes(random.Random(1).choices(b"ab\xff", k=900)) * 2 + b"a" * 500
    passages_ = [text[i:i + 200] for i in range(len(text) - 199)]
    places = {passage: place for place, passage in enumerate(sorted(set(passages_)))}
    keys = passages._suffix_order(text, np.arange(len(passages_)))
    assert np.unique(keys, return_inverse=True)[1].tolist() == [places[passage] for passage in passages_]


def test_texts_keep_what_is_unique(spark):
    unique = ["é" + "".join(random.Random(i).choices("abcdefgh ", k=150)) for i in range(3)]
    passage = "".join(random.Random(9).choices("klmnop ", k=400))
    docs = spark.createDataFrame([(i, u + passage, "src") for i, u in enumerate(unique)] + [(None, None, None)],
                                 "doc_id long, text string, source string")
    cleaned = passages.drop_repeated_passages(docs)
    assert cleaned.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {0: unique[0], 1: unique[1], 2: unique[2], None: None}
    assert passages.passage_removals(docs.limit(0)).count() == 0
