"""Finding the cheapest edits that give each conversation a sound structure.

A sound conversation is empty, or has an optional system turn and then user and assistant in turn. What a row allows
depends only on its role and its fault, so a conversation is a string over nine symbols.

Each symbol has a transfer matrix: for every state before it and after it, the cheapest edits in between.
Matrices multiply with (min, +). Re-Pair names what recurs in the strings of many conversations; each rule's
matrix is the product of two others and is computed once, however often the rule is used. Beside each cost stands the audit, the
letters of the edits, as a rope: a pair of two earlier ropes, so that long audits share their parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semlake.llm.grammar import PairGrammar

#: What edits cost. A row that breaks off costs more unless it is deleted.
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
#: States: nothing yet, after the system turn, after a user's turn, after an assistant's turn. The first and last may end.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES, ENDS = range(4), (0, 3)
ROLES = "sua"
#: Symbol of a row that has to go; the others are twice the place in ``ROLES`` (3: another role), plus 1 if it breaks off.
REMOVED = 8
#: Rules that a worker remembers from one batch of conversations to the next.
REMEMBERED_RULES = 50_000

NOT_BLANK, SENTENCE_END = re.compile(r"[^\x20\x09-\x0D]"), re.compile(r"[.!?][\x20\x09-\x0D]*\Z")
MODULUS, BASE = (1 << 89) - 1, 1_000_003


class Rope:
    """A string made of one letter or of two other ropes, with a fingerprint of its letters."""

    __slots__ = ("digest", "left", "length", "power", "right")

    def __init__(self, left: Rope | str, right: Rope | None = None) -> None:
        self.left, self.right = left, right
        if right is None:
            self.length, self.digest, self.power = 1, ord(left), BASE
        else:
            self.length = left.length + right.length
            self.digest = (left.digest * right.power + right.digest) % MODULUS
            self.power = left.power * right.power % MODULUS

    def parts(self, other: Rope) -> Iterator[tuple[str, str]]:
        """The letters of both from the first difference on; parts that are equal are skipped whole."""
        mine, others = [self], [other]
        while mine and others:
            a, b = mine.pop(), others.pop()
            if a.length == b.length and a.digest == b.digest:
                continue
            if a.length == b.length == 1:
                yield a.left, b.left
            elif a.length >= b.length:
                mine += [a.right, a.left]
                others.append(b)
            else:
                others += [b.right, b.left]
                mine.append(a)

    def precedes(self, other: Rope) -> bool:
        """Whether this string comes first. Neither may be the beginning of the other."""
        a, b = next(self.parts(other), ("", ""))
        return a < b

    def __str__(self) -> str:
        letters, waiting = [], [self]
        while waiting:
            rope = waiting.pop()
            if rope.right is None:
                letters.append(rope.left)
            else:
                waiting += [rope.right, rope.left]
        return "".join(letters)


Entry = tuple[int, Rope | None]
Matrix = dict[tuple[int, int], Entry]


def _joined(a: Rope | None, b: Rope | None) -> Rope | None:
    return Rope(a, b) if a and b else a or b


def _better(old: Entry | None, cost: int, left: Rope | None, right: Rope | None) -> Entry:
    """The cheaper one, else the first by its letters.

    Equally cheap edits of the same rows are never each other's beginning, as what follows would be inserts, which cost.
    So the best whole is always made of the best parts.
    """
    if old is None or cost < old[0]:
        return cost, _joined(left, right)
    if cost == old[0]:
        new = _joined(left, right)
        if new and old[1] and new.precedes(old[1]):
            return cost, new
    return old


def product(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest edits through two matrices, one after the other."""
    result: Matrix = {}
    for (i, j), (cost, audit) in left.items():
        for k in STATES:
            if (j, k) in right:
                more, rest = right[j, k]
                result[i, k] = _better(result.get((i, k)), cost + more, audit, rest)
    return result


def _inserts() -> Matrix:
    """Inserting no, one or two turns."""
    insert = Rope("I")
    one = {(i, j): (INSERT, insert) for (i, role), j in STEPS.items() if role != "s"}
    none: Matrix = {(i, i): (0, None) for i in STATES}
    return none | one | {key: entry for key, entry in product(one, one).items() if key not in none and key not in one}


INSERTS = _inserts()


def _symbol_matrix(symbol: int) -> Matrix:
    """Inserts, then what may be done with the row."""
    edits: Matrix = {(i, i): (DELETE, Rope("D")) for i in STATES}
    if symbol != REMOVED:
        extra = BROKEN_OFF * (symbol % 2)
        for (i, role), j in STEPS.items():
            if ROLES.find(role) == symbol // 2:
                edits[i, j] = (extra, Rope("K"))
            elif role != "s":
                edits[i, j] = (extra + REROLE, Rope("R"))
    return product(INSERTS, edits)


class RepairTable:
    """Cheapest edits of symbol strings, with the rules and matrices of all strings so far."""

    def __init__(self) -> None:
        self.grammar = PairGrammar(REMOVED + 1)
        self.matrices = [_symbol_matrix(symbol) for symbol in range(REMOVED + 1)]

    def cheapest(self, strings: list[tuple[int, ...]]) -> dict[tuple[int, ...], tuple[int, str]]:
        """Cost and audit of each distinct string."""
        if len(self.grammar.rules) > REMEMBERED_RULES:
            self.__init__()
        distinct = sorted(set(strings))
        compressed = self.grammar.compress([list(string) for string in distinct])
        for left, right in self.grammar.rules[len(self.matrices) - REMOVED - 1:]:
            self.matrices.append(product(self.matrices[left], self.matrices[right]))
        result = {}
        for string, symbols in zip(distinct, compressed, strict=True):
            row: Matrix = {(0, 0): (0, None)}
            for symbol in symbols:
                row = product(row, self.matrices[symbol])
            row = product(row, INSERTS)
            best = None
            for end in ENDS:
                if (0, end) in row:
                    best = _better(best, row[0, end][0], row[0, end][1], None)
            result[string] = best[0], str(best[1] or "")
        return result


def faults(roles: list[str], texts: list[str]) -> tuple[tuple[int, ...], list[int]]:
    """The symbol of each row, and how many rows are blank, repeat an earlier one or break off (first fault only)."""
    symbols, counts, seen = [], [0, 0, 0], set()
    for row in zip(roles, texts, strict=True):
        role, text = row
        fault = None
        if not NOT_BLANK.search(text):
            fault = 0
        elif row in seen:
            fault = 1
        elif not SENTENCE_END.search(text):
            fault = 2
        seen.add(row)
        if fault is not None:
            counts[fault] += 1
        place = ROLES.find(role[0]) if role else -1
        symbols.append(REMOVED if fault in (0, 1) else 2 * (place if place >= 0 else 3) + (fault == 2))
    return tuple(symbols), counts


def apply_edits(audit: str, roles: list[str], texts: list[str]) -> tuple[list[str], list[str]]:
    """Roles and texts after the edits. Their number settles which role each edited turn gets."""
    rows = iter(zip(roles, texts, strict=True))
    turns = len(audit) - audit.count("D")
    new_roles, new_texts = [], []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if (turns - len(new_roles)) % 2 else "user"
        new_roles.append(role)
        new_texts.append(text)
    return new_roles, new_texts


def _repair(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    table = RepairTable()
    for all_roles, all_texts in batches:
        conversations = [(list(roles), list(texts)) for roles, texts in zip(all_roles, all_texts, strict=True)]
        found = [faults(*conversation) for conversation in conversations]
        cheapest = table.cheapest([symbols for symbols, _ in found])
        rows = []
        for (roles, texts), (symbols, counts) in zip(conversations, found, strict=True):
            cost, audit = cheapest[symbols]
            initials = [role[:1] for role in roles]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            rows.append((*counts, illegal, cost, audit, *apply_edits(audit, roles, texts)))
        yield pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles", "texts"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend its structure.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; missing turn numbers come first, equal ones in the order of role
    and text, and a missing role or text is empty. Rows without a ``conv_id`` belong to no conversation.
    ``conversations`` (``conv_id``) adds conversations that have no rows. A conversation has to fit in one row.

    A row's first fault counts: ``blank``, ``duplicate`` (role and text as in an earlier row) or ``truncated`` (doesn't end like a
    sentence). The first two have to be deleted. ``gaps`` counts turn numbers missing in between, ``illegal`` neighbours whose roles can't follow each other.
    ``audit`` has a letter for each edit: Keep, Rerole, Delete, Insert. ``repaired`` is the outcome, an array of role and text.
    """
    own = ["conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")]
    grouped = (turns.select(own).filter("conv_id IS NOT NULL").groupBy("conv_id")
               .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows")))
    if conversations is not None:
        grouped = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(grouped, "conv_id", "left")
    none = F.array().cast("array<string>")
    repair = F.pandas_udf(_repair, "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                                   "roles array<string>, texts array<string>")
    numbers = F.array_compact("rows.turn")
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    repaired = F.transform("found.roles", lambda role, i: F.struct(role.alias("role"), F.get("found.texts", i).alias("text")))
    return (grouped.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                           repair(F.coalesce("rows.role", none), F.coalesce("rows.text", none)).alias("found"))
            .select("conv_id", "gaps", *[f"found.{name}" for name in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")],
                    repaired.alias("repaired")))
