"""Cheapest repairs against trying all edits. All turns are made up."""

from __future__ import annotations

import random
from itertools import product

from semlake.llm.conversation_repair import REMOVED, RepairTable, repair_conversations
from semlake.llm.grammar import PairGrammar

SCHEMA = "conv_id long, turn long, role string, text string, audit int, rows string"


def plain(symbols: tuple[int, ...]) -> tuple[int, str]:
    """Try every edit of every row, with up to two turns inserted in each place."""
    found = []
    choices = []
    for symbol in symbols:
        extra = 5 * (symbol % 2)
        edits = [(2, "D", "")]
        if symbol != REMOVED:
            edits += [(extra, "K", "suax"[symbol // 2]), (extra + 1, "R", "u"), (extra + 1, "R", "a")]
        choices += [[(5 * len(new), "I" * len(new), new) for new in ("", "u", "a", "ua", "au")], edits]
    choices.append([(5 * len(new), "I" * len(new), new) for new in ("", "u", "a", "ua", "au")])
    for edits in product(*choices):
        roles = "".join(edit[2] for edit in edits)
        pairs = roles[1:] if roles[:1] == "s" else roles
        if not roles or (pairs and pairs == "ua" * (len(pairs) // 2)):
            found.append((sum(edit[0] for edit in edits), "".join(edit[1] for edit in edits)))
    return min(found)


def one_by_one(symbols: tuple[int, ...]) -> tuple[int, str]:
    """The same for long strings: the best edits up to each row, by the role that the next turn must have."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}
    for symbol in [*symbols, None]:
        for _ in range(2):
            for last, (cost, audit) in list(best.items()):
                for role in follow[last].replace("s", ""):
                    best[role] = min(best.get(role, (10**9, "")), (cost + 5, audit + "I"))
        if symbol is None:
            return min(best[last] for last in ("", "a") if last in best)
        after = {last: (cost + 2, audit + "D") for last, (cost, audit) in best.items()}
        for last, (cost, audit) in best.items():
            for role in follow[last] if symbol != REMOVED else "":
                extra = 5 * (symbol % 2)
                if role == "suax"[symbol // 2]:
                    after[role] = min(after.get(role, (10**9, "")), (cost + extra, audit + "K"))
                elif role != "s":
                    after[role] = min(after.get(role, (10**9, "")), (cost + extra + 1, audit + "R"))
        best = after


def test_cheapest_edits():
    rng = random.Random(13)
    short = [tuple(rng.choices(range(9), k=rng.randrange(4))) for _ in range(60)]
    table = RepairTable()
    assert table.cheapest(short) == {string: plain(string) for string in short}
    long = [tuple(rng.choices(range(9), weights, k=rng.randrange(60))) for _ in range(200)
            for weights in ([1] * 9, [1, 0, 9, 2, 9, 2, 0, 0, 1])]
    long += [(2,) * 3_001, (2, 4) * 20_000, (4, 4, 2) * 500]
    assert table.cheapest(long) == {string: one_by_one(string) for string in set(long)}
    assert table.cheapest(short) == {string: one_by_one(string) for string in short}


def test_grammar_gives_back_the_sequences():
    rng = random.Random(4)
    sequences = [rng.choices(range(3), k=rng.randrange(50)) for _ in range(40)] + [[1] * 17, [], [0, 0, 0]]
    grammar = PairGrammar(3)
    compressed = grammar.compress(sequences)

    def expand(symbol: int) -> list[int]:
        return [symbol] if symbol < 3 else [s for part in grammar.rules[symbol - 3] for s in expand(part)]

    assert [[s for symbol in sequence for s in expand(symbol)] for sequence in compressed] == sequences
    pairs = [pair for sequence in compressed for pair in zip(sequence, sequence[1:]) if pair[0] != pair[1]]
    assert len(pairs) == len(set(pairs))


def test_conversations_with_all_faults(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So!  \n"),
            (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 5, "assistant", "  "), (2, 7, "tool", "Because."),
            (3, None, "user", "It breaks"), (3, 4, None, None), (3, 2, "assistant", "Yes."), (None, 1, "user", "Lost."),
            (4, 0, "assistant", "x" * 100_000 + ".")]
    turns = spark.createDataFrame([(*row, 1, "") for row in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:8] + ([tuple(t) for t in r["repaired"]],) for r in repair_conversations(turns, ids).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Why?"), ("assistant", "So!  \n")]),
        2: (5, 1, 1, 0, 2, 5, "KDDR", [("user", "Why?"), ("assistant", "Because.")]),
        3: (1, 1, 0, 1, 1, 6, "DDD", []),
        4: (0, 0, 0, 0, 0, 2, "D", []),
        5: (0, 0, 0, 0, 0, 0, "", []),
    }
    assert repair_conversations(turns.limit(0)).count() == 0
