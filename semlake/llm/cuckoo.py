"""A set membership filter of two bytes a key from which keys can be removed again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Share of the slots that may be taken before a larger filter is due.
FULL = 0.9
#: Turns that keys get to push others aside before they are stored apart.
TURNS = 200


class CuckooFilter:
    """Keeps a 16-bit print of each key in one of two buckets; all work is on arrays of 64-bit hashes.

    A key that was added is always found. Another is found by chance in about one of 8,000 cases.
    Prints without room in either bucket are kept in ``rest``. Only keys that were added may be removed.
    """

    def __init__(self, slots: bytes, rest: np.ndarray) -> None:
        self.table = np.frombuffer(slots, np.uint16).reshape(-1, SLOTS).copy()
        self.rest = np.asarray(rest, np.int64)

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for ``keys`` keys and half as many more."""
        buckets = 1
        while buckets * SLOTS * FULL < keys * 1.5:
            buckets *= 2
        return cls(bytes(buckets * SLOTS * 2), np.empty(0, np.int64))

    def _other(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (prints.astype(np.int64) * 0x5BD1E995 & len(self.table) - 1)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The print of each key and its first bucket."""
        prints = (hashes & 0xFFFF).astype(np.uint16)
        return np.maximum(prints, 1), hashes >> 16 & len(self.table) - 1

    def _codes(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """A print with both of its buckets, as one number."""
        return np.minimum(buckets, self._other(prints, buckets)) << 16 | prints

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key may have been added."""
        prints, buckets = self._places(hashes)
        found = (self.table[buckets] == prints[:, None]).any(1)
        found |= (self.table[self._other(prints, buckets)] == prints[:, None]).any(1)
        return found | np.isin(self._codes(prints, buckets), self.rest) if len(self.rest) else found

    def add(self, hashes: np.ndarray) -> None:
        """Add keys, all at once; those without a free slot push others to their second bucket."""
        random = np.random.default_rng(len(hashes))
        prints, buckets = self._places(hashes)
        for turn in range(TURNS):
            if not len(prints):
                return
            order = buckets.argsort(kind="stable")
            prints, buckets = prints[order], buckets[order]
            _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
            place = np.arange(len(buckets)) - np.repeat(starts, sizes)
            free = self.table[buckets] == 0
            slot = free & (free.cumsum(1) == place[:, None] + 1)
            fits = slot.any(1)
            self.table[buckets[fits], slot[fits].argmax(1)] = prints[fits]
            prints, buckets = prints[~fits], buckets[~fits]
            if turn:
                pushed, first = np.unique(buckets, return_index=True)
                slots = random.integers(0, SLOTS, len(pushed))
                prints[first], self.table[pushed, slots] = self.table[pushed, slots], prints[first]
            buckets = self._other(prints, buckets)
        self.rest = np.concatenate([self.rest, self._codes(prints, buckets)])

    def remove(self, hashes: np.ndarray) -> None:
        """Remove keys that were added."""
        prints, buckets = self._places(hashes)
        codes = self._codes(prints, buckets)
        for print_, code, pair in zip(prints, codes, zip(buckets, self._other(prints, buckets), strict=True), strict=True):
            for bucket in pair:
                slots = np.flatnonzero(self.table[bucket] == print_)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break
            else:
                self.rest = np.delete(self.rest, np.flatnonzero(self.rest == code)[:1])
