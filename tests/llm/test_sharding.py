"""Shards: against a brute-force minimax partition, and with odd rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from semlake.llm.sharding import minimax_cuts, shard_by_bytes

SCHEMA = "doc_id long, text string"


def best_largest(sizes: list[int], shards: int) -> int:
    """The smallest possible largest part, over every way to cut."""
    best = sum(sizes)
    for cuts in combinations(range(1, len(sizes)), min(shards, len(sizes)) - 1):
        ends = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:], strict=False)))
    return best


@pytest.mark.parametrize("seed", range(4))
def test_largest_shard_is_as_small_as_possible(spark, seed):
    rng = random.Random(seed)
    # Hashes close together, so that the first pass can't tell the groups apart.
    groups = sorted((rng.choice([0, 7 << 40]) + rng.randrange(1 << 20), rng.randint(1, 60)) for _ in range(12))
    cuts = minimax_cuts(spark.createDataFrame(groups, "hash long, size long"), 4)
    parts = [0] * (len(cuts) + 1)
    for value, size in groups:
        parts[sum(value > c for c in cuts)] += size
    assert max(parts) == best_largest([s for _, s in groups], 4)


def test_copies_stay_together_and_slots_have_no_gaps(spark):
    rng = random.Random(5)
    texts = ["copy" * 50] * 300 + [None, "", "é"] + [f"text {i} " * rng.randint(1, 9) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("size", F.lit("clash"))
    rows = shard_by_bytes(docs, 8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert len({r["shard"] for r in rows if texts[r["doc_id"]] == "copy" * 50}) == 1
    assert next(r["size"] for r in rows if texts[r["doc_id"]] == "é") == 18
    sizes = []
    for shard in range(8):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        sizes.append(sum(r["size"] for r in own))
    # The copies exceed an equal share; the others are even.
    assert sorted(sizes)[-2] < 1.1 * sorted(sizes)[0]


def test_repeated_rows_and_no_rows(spark):
    same = spark.createDataFrame([(None, None)] * 5, SCHEMA)
    assert sorted(r["slot"] for r in shard_by_bytes(same).collect()) == [0, 1, 2, 3, 4]
    assert shard_by_bytes(same.limit(0)).count() == 0
