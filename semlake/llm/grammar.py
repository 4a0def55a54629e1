"""Re-Pair: a grammar that names frequent pairs of symbols, then pairs of those names, and so on."""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush


class PairGrammar:
    """Symbols from ``first_rule`` on stand for the pairs in ``rules``. Rules are kept and used again."""

    def __init__(self, first_rule: int) -> None:
        self.first_rule = first_rule
        self.rules: list[tuple[int, int]] = []
        self.names: dict[tuple[int, int], int] = {}

    def name(self, pair: tuple[int, int]) -> int:
        """The symbol for a pair."""
        if pair not in self.names:
            self.names[pair] = self.first_rule + len(self.rules)
            self.rules.append(pair)
        return self.names[pair]

    def compress(self, sequences: list[list[int]]) -> list[list[int]]:
        """Replace the most frequent pair in all sequences until no pair occurs twice."""
        symbols: list[int | None] = [None]
        for sequence in sequences:
            symbols += [*sequence, None]
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        places = defaultdict(set)
        for i in range(len(symbols) - 1):
            if symbols[i] is not None and symbols[i + 1] is not None:
                places[symbols[i], symbols[i + 1]].add(i)
        queue = [(-len(found), pair) for pair, found in places.items() if len(found) > 1]
        heapify(queue)
        while queue:
            count, pair = heappop(queue)
            found = places[pair]
            if len(found) != -count:  # changed since; the count in the queue is the latest if it's still right
                if len(found) > 1:
                    heappush(queue, (-len(found), pair))
                continue
            changed = set()
            for i in sorted(found):
                right = after[i]
                if symbols[i] != pair[0] or right >= len(symbols) or symbols[right] != pair[1] or i not in found:
                    continue  # overlapped with the one before, as in a run of equal symbols
                left, end = before[i], after[right]
                places[symbols[left], symbols[i]].discard(left)
                places[symbols[right], symbols[end]].discard(right)
                found.discard(i)
                symbols[i], symbols[right] = self.name(pair), None
                after[i], before[end] = end, i
                for start, stop in ((left, i), (i, end)):
                    if symbols[start] is not None and symbols[stop] is not None:
                        places[symbols[start], symbols[stop]].add(start)
                        changed.add((symbols[start], symbols[stop]))
            found.clear()
            for new in changed:
                if len(places[new]) > 1:
                    heappush(queue, (-len(places[new]), new))
        result, at = [], after[0]
        for _ in sequences:
            result.append([])
            while symbols[at] is not None:
                result[-1].append(symbols[at])
                at = after[at]
            at = after[at]
        return result
