"""SimHash: links and groups against a comparison of every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from semlake.llm import simhash
from semlake.llm.passages import drop_repeated_passages
from semlake.llm.simhash import drop_near_duplicates, near_duplicate_groups


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    """Smallest id reachable over pairs within four bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    return group


def make_texts(rng: random.Random) -> list[str | None]:
    texts: list[str | None] = [None, "", " \n", "One two", "ÀB one", "x" * 50_000]
    for _ in range(25):
        words = [rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 6)):
            texts.append(rng.choice([" ", "\n", "\t "]).join(words))
            words[rng.randrange(len(words))] = "Changed"
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = make_texts(random.Random(2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("value", F.lit("clash"))
    expected = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    groups = plain_groups(expected)
    rows = near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == expected
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_keeps_its_whole_text(spark):
    """Repeated rows, copies without an id and ids with several texts, all made up for the test."""
    rng = random.Random(5)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = drop_near_duplicates(docs)
    expected = {(1, a), (None, b), (2, c), (3, d), (4, "")}
    for left in (kept, drop_repeated_passages(kept)):
        found = [tuple(row) for row in left.select("doc_id", "text").collect()]
        assert len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("task_size", [20_000, 60])
def test_crowded_fingerprints_lose_no_link(spark, monkeypatch, task_size):
    """Many fingerprints around few centres, also when they must be cut into slices."""
    monkeypatch.setattr(simhash, "TASK_FINGERPRINTS", task_size)
    rng = random.Random(8)
    values = set()
    for _ in range(3):
        centre = rng.getrandbits(64)
        for _ in range(130):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))))
    groups = plain_groups({v: v for v in values})
    signed = lambda v: int(np.uint64(v).astype(np.int64))
    links = simhash.link_fingerprints(spark.createDataFrame([(signed(v),) for v in values], "value long")).collect()
    root = {signed(v): signed(v) for v in values}
    find = lambda v: v if root[v] == v else find(root[v])
    for a, b in links:
        assert (a ^ b).bit_count() <= 64
        root[find(a)] = find(b)
    found = {}
    for v in values:
        found.setdefault(find(signed(v)), set()).add(v)
    wanted = {}
    for v, g in groups.items():
        wanted.setdefault(g, set()).add(v)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))
