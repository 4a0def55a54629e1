"""The tree of shared beginnings against one built from plain dictionaries. All turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from semlake.llm.conversation_trie import prefix_nodes, turn_strings
from semlake.llm.queries import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string, ids int, depth string"


def plain(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        parents = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        rows.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own),
                     sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below), saved,
                     sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(rng: random.Random, size: int) -> dict[int, list[tuple]]:
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("", "héllo", "a" * 30, "b\n", "user")]
    found = {i: [turns[0]] + rng.choices(turns, [9] * 5 + [1] * 10, k=rng.choice([0, 1, 2, 3, 7])) for i in range(size)}
    found |= {size + i: found[i][:] for i in range(0, size, 3)}  # exact copies
    found |= {2 * size + i: [(f"role {i}", "")] for i in range(300)}  # a node with very many children
    found |= {3 * size + i: found[1] + turns * i for i in range(30)}  # long ones, each the beginning of the next
    return found | {-5: [], 10_000: []}


def test_equals_plain_tree(spark):
    conversations = made_up(random.Random(12), 200)
    rows = [(c, t, role or None, text or None, 0, "") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = plain(conversations)
    assert sorted(map(tuple, shared_beginnings(turns, ids).collect()), key=str) == want
    # Many small ranges, whose borders cut through shared beginnings.
    found = prefix_nodes(turn_strings(turns, ids), range_bytes=2_000).drop("node").collect()
    assert sorted(map(tuple, found), key=str) == sorted((row[:-1] for row in want), key=str)


def test_odd_rows(spark):
    assert shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, "user", "first", 0, ""), (1, 0, "user", "x", 0, ""), (1, 0, "user", "x", 0, ""), (2, -1, "user", "first", 0, ""),
            (None, 5, "user", "without a conversation", 0, "")]
    nodes = {(r["depth"], r["conv_id"]): r["n_convs"] for r in shared_beginnings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert nodes == {(0, 1): 2, (1, 1): 2, (2, 1): 1, (3, 1): 1}
