"""An adaptive radix tree over byte strings made of ids of one width."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

#: Children up to which a node finds one by searching their first bytes, and by a table of places.
SEARCHED, INDEXED = 16, 48


class Node:
    """A branch of the tree: the bytes that lead to it, and its children by their first byte.

    Few children stand in order of that byte. With more, a table of 256 places leads to them, and
    with very many they stand in a row of 256 themselves.
    """

    __slots__ = ("children", "count", "firsts", "index", "path", "smallest")

    def __init__(self, path: bytes, count: int, smallest: int) -> None:
        self.path, self.count, self.smallest = path, count, smallest
        self.firsts: bytearray | None = bytearray()
        self.index: bytearray | None = None
        self.children: list[Node | None] = []

    def find(self, byte: int) -> Node | None:
        """The child whose path starts with ``byte``."""
        if self.firsts is not None:
            place = self.firsts.find(byte)
            return self.children[place] if place >= 0 else None
        if self.index is not None:
            return self.children[self.index[byte] - 1] if self.index[byte] else None
        return self.children[byte]

    def put(self, child: Node) -> None:
        """Add a child, or replace the one with the same first byte."""
        byte = child.path[0]
        if self.firsts is not None:
            place = bisect_left(self.firsts, byte)
            if self.firsts[place:place + 1] == child.path[:1]:
                self.children[place] = child
                return
            if len(self.firsts) < SEARCHED:
                self.firsts.insert(place, byte)
                self.children.insert(place, child)
                return
            self.index = bytearray(256)
            for i, first in enumerate(self.firsts, 1):
                self.index[first] = i
            self.firsts = None
        if self.index is not None:
            if self.index[byte]:
                self.children[self.index[byte] - 1] = child
                return
            if len(self.children) < INDEXED:
                self.children.append(child)
                self.index[byte] = len(self.children)
                return
            self.children = [self.children[place - 1] if place else None for place in self.index]
            self.index = None
        self.children[byte] = child

    def in_order(self) -> list[Node]:
        """All children by their first byte."""
        if self.index is not None:
            return [self.children[place - 1] for place in self.index if place]
        return [child for child in self.children if child is not None]


def _common(path: bytes, key: bytes, start: int) -> int:
    """How many bytes of ``path`` the key continues with at ``start``."""
    if key.startswith(path, start):
        return len(path)
    low, high = 0, len(path)
    while high - low > 1:
        middle = (low + high) // 2
        if key.startswith(path[low:middle], start + low):
            low = middle
        else:
            high = middle
    return low


class RadixTree:
    """Counts, and the smallest member, of everything below a path. A path without branches is one node."""

    def __init__(self, width: int) -> None:
        self.width, self.root = width, Node(b"", 0, 0)

    def insert(self, key: bytes, count: int, smallest: int) -> None:
        """Add ``count`` members with this key, the smallest of them ``smallest``."""
        root = self.root
        root.smallest = min(root.smallest, smallest) if root.count else smallest
        root.count += count
        node, start = root, 0
        while start < len(key):
            child = node.find(key[start])
            if child is None:
                node.put(Node(key[start:], count, smallest))
                return
            shared = _common(child.path, key, start)
            if shared < len(child.path):
                upper = Node(child.path[:shared], child.count, child.smallest)
                child.path = child.path[shared:]
                upper.put(child)
                node.put(upper)
                child = upper
            child.count += count
            child.smallest = min(child.smallest, smallest)
            node, start = child, start + shared

    def id_nodes(self) -> Iterator[tuple[int, int, bytes, bytes, Node]]:
        """Parents first and in key order, the places where an id ends: their parent's number (-1: none), their depth
        in ids, the MD5 of all ids up to there, the last id, and the branch that holds the members below."""
        yield -1, 0, hashlib.md5(usedforsecurity=False).digest(), b"", self.root
        number = 0
        stack = [(child, 0, 0, b"", hashlib.md5(usedforsecurity=False)) for child in reversed(self.root.in_order())]
        while stack:
            node, parent, depth, begun, digest = stack.pop()
            path = begun + node.path
            whole = len(path) // self.width * self.width
            if whole:
                digest = digest.copy()
            for start in range(0, whole, self.width):
                last = path[start:start + self.width]
                digest.update(last)
                depth, number = depth + 1, number + 1
                yield parent, depth, digest.digest(), last, node
                parent = number
            stack += [(child, parent, depth, path[whole:], digest) for child in reversed(node.in_order())]
