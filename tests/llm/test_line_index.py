"""Line dedup against a plain version, and an index that grows and shrinks."""

from __future__ import annotations

import random

import numpy as np

from semlake.llm.cuckoo import CuckooFilter
from semlake.llm.line_index import BLANKS, LOWER, LineIndex, drop_shared_lines

SCHEMA = "doc_id long, text string, key int, shard int, n_lines int"


def plain(docs: list[tuple]) -> dict:
    """Kept text, lines and dropped lines of each row by looking every key up."""
    keys = lambda text: [line.strip(BLANKS).translate(LOWER) for line in (text or "").split("\n")]
    order = lambda doc_id: (doc_id is None, doc_id or 0)
    first = {}
    for doc_id, text, *_ in docs:
        for key in keys(text):
            first[key] = min(first.get(key, doc_id), doc_id, key=order)
    rows = []
    for doc_id, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys(text), strict=True) if len(key) < 10 or first[key] == doc_id]
        rows.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(rows, key=str)


def found(df) -> list[tuple]:
    return sorted([(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect()], key=str)


def documents(rng: random.Random, ids: range) -> list[tuple]:
    """Made-up documents; some lines are common, one is in most of them."""
    lines = [f"common line number {i}" for i in range(20)] + ["Short", "", "  ÄÖÜ äöü ÄÖÜ ", "ＦＵＬＬ ｗｉｄｔｈ line\r"]
    rows = []
    for i in ids:
        own = [f"line {rng.random()}" for _ in range(3)]
        some = [rng.choice([str.upper, str.title, lambda s: f"\t{s} "])(line) for line in rng.sample(lines, 4)]
        rows.append((i, "\n".join(rng.sample(own + some + ["the line of everyone"], 7)), 1, 2, 3))
    return rows


def test_equals_plain_version_with_odd_rows(spark):
    docs = documents(random.Random(1), range(300))
    docs += [(500, None, 1, 2, 3), (501, "", 1, 2, 3), (None, docs[0][1], 1, 2, 3), (None, "only here, without an id", 1, 2, 3),
             (None, "only here, without an id", 1, 2, 3), docs[7], docs[7], (-4, "LINE of a negative id\n" * 5000, 1, 2, 3),
             (502, "line OF a negative id", 1, 2, 3), (503, "x" * 200_000, 1, 2, 3), (504, "X" * 200_000 + "\n", 1, 2, 3)]
    out = drop_shared_lines(spark.createDataFrame(docs, SCHEMA))
    assert found(out) == plain(docs)
    assert out.columns == ["doc_id", "text", "key", "shard", "n_lines", "n_dropped"]
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_come_and_go(spark, scratch_dir):
    rng = random.Random(2)
    docs = documents(rng, range(0, 400, 2))
    index = LineIndex(spark, scratch_dir)
    index.insert(spark.createDataFrame(docs[50:], SCHEMA))
    more = docs[:50] + documents(rng, range(1, 600, 2))
    index.insert(spark.createDataFrame(more, SCHEMA))
    docs = docs[50:] + more
    assert found(index.without_shared_lines(spark.createDataFrame(docs, SCHEMA))) == plain(docs)

    index = LineIndex.load(spark, scratch_dir)
    gone = [row[0] for row in docs if row[0] < 30 or rng.random() < 0.9]
    index.delete(spark.createDataFrame([(i,) for i in [*gone, 9999]], "doc_id long"))
    left = [row for row in docs if row[0] not in gone]
    assert found(index.without_shared_lines(spark.createDataFrame(left, SCHEMA))) == plain(left)

    # A document that comes back counts again.
    back = [row for row in docs if row[0] == gone[0]]
    index.insert(spark.createDataFrame(back, SCHEMA))
    assert found(index.without_shared_lines(spark.createDataFrame(left + back, SCHEMA))) == plain(left + back)


def test_filter_finds_what_was_added_until_it_is_removed():
    random_ = np.random.default_rng(3)
    hashes = random_.integers(-2**63, 2**63 - 1, 60_000)
    known, others = hashes[:30_000], hashes[30_000:]
    for filter_ in (CuckooFilter.sized_for(20_000), CuckooFilter.sized_for(5_000)):  # the second one overflows
        filter_.add(known[:10_000])
        filter_.add(known[10_000:])
        assert filter_.contains(known).all()
        assert len(filter_.rest) or filter_.contains(others).mean() < 0.001
        filter_.remove(known[:15_000])
        assert filter_.contains(known[15_000:]).all()
    small = CuckooFilter.sized_for(20_000)
    small.add(known)
    small.remove(known)
    assert not small.table.any() and not len(small.rest)
