"""Mixing: targets by hand, budgets met, and the same result in each run."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from semlake.llm.mixing import mixed_documents, mixture, targets

SCHEMA = "doc_id long, source string, text string, size string"


def test_targets_stop_at_three_times_the_source():
    # Shares 50, 20, 10 of 80 by weight; b can give 3 * 4, and its excess of 8 goes to a and c by 5 to 1.
    got = targets({"a": 36, "b": 4, "c": 40})
    assert got == pytest.approx({"a": 68 * 5 / 6, "b": 12, "c": 68 / 6})
    assert targets({"a": 0, None: 0}) == {"a": 0, None: 0}
    assert targets({"a": 5}) == {"a": 5}


def test_sources_meet_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", "É", None]), "w " * rng.randint(0, 40), "clash") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(-1, "a", None, None), (-2, "tiny", "one two", None)], SCHEMA)
    result = mixture(docs).collect()
    assert len(result) == 3002
    source = {r[0]: r[1] for r in rows} | {-1: "a", -2: "tiny"}
    taken, target = Counter(), {}
    for r in result:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    for name, words in taken.items():
        assert abs(words - target[name]) <= 20
    assert sorted(result) == sorted(mixture(docs.repartition(5)).collect())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert all(copies[r["doc_id"]] * r["size"] == r["taken"] for r in result)
    assert mixture(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_meet_the_targets(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, 1, i]), rng.choice("ab"), f"{i} " + "w " * rng.randint(0, 40), None) for i in range(2000)]
    got = mixture(spark.createDataFrame(rows, SCHEMA)).collect()
    taken = Counter()
    for r in got:
        taken[r["target"]] += r["taken"]
    assert len(got) == 2000 and all(abs(words - target) <= 21 for target, words in taken.items())
