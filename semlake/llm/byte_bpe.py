"""Byte-level BPE: encoding whole texts to token ids, and decoding them.

A text is first split into pre-tokens (words with their leading blank, numbers,
punctuation, white space), as the vocabulary's split pattern asks. Inside a
pre-token, the adjacent pair whose joined bytes have the lowest rank merges
first, the leftmost among equals.

Pairs wait in buckets, one per rank, and a hierarchical bitmap over the ranks
leads to the lowest bucket that isn't empty by find-first-set. Tokens form a
linked list, so a merge touches its two neighbours only. Entries whose pair has
changed since are skipped when their turn comes. One queue serves all new
pre-tokens of many texts, and a bucket's merges happen at once, so a megabyte
without a blank takes no longer than a megabyte of words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache, lru_cache
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Encoded pre-tokens that a worker remembers.
REMEMBERED = 300_000
#: Characters of the texts that a worker encodes at once.
PORTION_CHARS = 4_000_000

SPACE, LETTER, NUMBER, OTHER = range(4)


class RankQueue:
    """Positions in buckets by rank; the lowest rank with a bucket is found in two steps."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.groups: dict[int, int] = {}  # for each 256 ranks, a bit per rank with a bucket
        self.top = 0  # a bit per group that isn't empty

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions to the buckets of their ranks."""
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        bounds = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:], strict=False):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
                continue
            self.buckets[rank] = [positions[start:end]]
            group = rank >> 8
            self.groups[group] = self.groups.get(group, 0) | 1 << (rank & 255)
            self.top |= 1 << group

    def pop(self) -> tuple[int, np.ndarray]:
        """Take out the bucket of the lowest rank."""
        group = (self.top & -self.top).bit_length() - 1
        bits = self.groups[group]
        rank = group << 8 | (bits & -bits).bit_length() - 1
        self.groups[group] = bits & (bits - 1)
        if not self.groups[group]:
            self.top &= self.top - 1
        chunks = self.buckets.pop(rank)
        return rank, np.unique(np.concatenate(chunks) if len(chunks) > 1 else chunks[0])


class Merges:
    """What joins to what: the rank of each pair of tokens whose joined bytes are a token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        left, right, joined = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = keys.argsort()
        self.keys, self.joined = np.append(keys[order], np.iinfo(np.int64).max), np.append(joined[order], -1)
        #: Beside a token's merge, no pair of a lower rank can arise, so all its merges may go at once.
        size = max(ranks.values()) + 1
        lowest = np.full(size, size)
        np.minimum.at(lowest, left, joined)
        np.minimum.at(lowest, right, joined)
        self.together = lowest > np.arange(size)
        #: 0xFF occurs in no UTF-8 text; it separates pre-tokens, and nothing merges with it.
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(255)] + [1 << 31], np.int64)

    def opens_lower(self, rank: int, previous: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Whether the new token forms a pair of a lower rank with a neighbour, or with its like."""
        new = np.full(len(previous), rank)
        opened = (self.rank(previous, new), self.rank(new, following), self.rank(new, new))
        return np.logical_or.reduce([(r >= 0) & (r < rank) for r in opened])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of tokens, or -1."""
        keys = left << 32 | right
        at = self.keys.searchsorted(keys)
        return np.where(self.keys[at] == keys, self.joined[at], -1)


def merge(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """The token ids of each pre-token, packed; one queue serves them all."""
    data = np.frombuffer(b"\xff" + b"\xff".join(pieces) + b"\xff", np.uint8)
    token = merges.single[data]
    after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
    due = np.append(merges.rank(token[:-1], token[1:]), -1)
    first = np.ones(len(data), bool)  # positions where a token starts
    queue = RankQueue()
    waiting = np.flatnonzero(due >= 0)
    if len(waiting):
        queue.push(due[waiting], waiting)
    word = (data == 255).cumsum()
    while queue.top:
        rank, left = queue.pop()
        left = left[due[left] == rank]
        if len(left) > 1:
            # Of pairs that overlap in a row, every other one merges.
            apart = np.append(True, after[left[:-1]] != left[1:])
            index = np.arange(len(left))
            chosen = (index - np.maximum.accumulate(np.where(apart, index, 0))) % 2 == 0
            if not merges.together[rank]:
                # Where a merge opens a pair of a lower rank, that one comes before the others.
                urgent = merges.opens_lower(rank, token[before[left]], token[after[after[left]]])
                if urgent.any():
                    first_of_word = np.append(True, word[left[1:]] != word[left[:-1]])
                    later = ~first_of_word & np.isin(word[left], word[left[urgent]])
                    if later.any():
                        queue.push(np.full(later.sum(), rank), left[later])
                        chosen &= ~later
            left = left[chosen]
        right = after[left]
        end = after[right]
        after[left], before[end] = end, left
        token[left], due[right], first[right] = rank, -1, False
        previous = before[left]
        due[left] = merges.rank(token[left], token[end])
        due[previous] = merges.rank(token[previous], token[left])
        touched = np.concatenate((left, previous))
        ranks = due[touched]
        touched = touched[ranks >= 0]
        if len(touched):
            queue.push(ranks[ranks >= 0], touched)
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(data[starts] == 255).tolist()
    ids = token[starts].astype("<u4").tobytes()
    return [ids[4 * (a + 1):4 * b] for a, b in zip(ends, ends[1:], strict=False)]


#: White space, as ranges of code points.
WHITE_SPACE = ((0x9, 0xD), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
               (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))
#: Letters and numbers that Unicode 16 added; Python's own tables may be older.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0))
NEW_NUMBERS = ((0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
               (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA))


@cache
def _kinds() -> np.ndarray:
    """For each code point: white space, letter, number or another character."""
    by_category = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((by_category.get(category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for kind, ranges in ((SPACE, WHITE_SPACE), (LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            kinds[first:last + 1] = kind
    return kinds


@cache
def _latin_kinds() -> bytes:
    return _kinds()[:256].tobytes()


def split(text: str) -> list[str]:
    """The matches of the vocabulary's split pattern, found for all characters at once.

    The pattern: ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    """
    if not text:
        return []
    try:
        narrow = text.encode("latin-1")
        chars, kinds = np.frombuffer(narrow, np.uint8), np.frombuffer(narrow.translate(_latin_kinds()), np.uint8)
    except UnicodeEncodeError:
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kinds = _kinds()[chars]
    starts = np.ones(len(chars) + 3, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=starts[1:len(chars)])
    # The last white space before another character stands alone, or leads that one if a blank.
    leading = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE))
    starts[leading] = True
    starts[leading[chars[leading] == ord(" ")] + 1] = False
    if "'" in text:
        for at in np.flatnonzero((chars == ord("'")) & starts[:len(chars)]).tolist():
            length = 2 if text[at + 1:at + 2] in ("s", "t", "m", "d") else 3 * (text[at + 1:at + 3] in ("re", "ve", "ll"))
            if length:
                starts[at + 1:at + length] = False
                starts[at + length] = True
    bounds = [*np.flatnonzero(starts[:len(chars)]).tolist(), len(text)]
    return [text[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


class Vocabulary:
    """A rank file: one base64 token and its rank per line."""

    def __init__(self, lines: bytes) -> None:
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = dict(zip(self.ranks.values(), self.ranks, strict=True))
        in_order = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self.token_sizes = np.array([len(token) for token in in_order])
        self.token_starts = self.token_sizes.cumsum() - self.token_sizes
        self.merges = Merges(self.ranks)
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Work out the ids of pre-tokens that were not seen before."""
        whole = {p: self.ranks.get(p.encode()) for p in pieces}
        self.known.update((p, rank.to_bytes(4, "little")) for p, rank in whole.items() if rank is not None)
        rest = [p for p, rank in whole.items() if rank is None]
        if rest:
            self.known.update(zip(rest, merge([p.encode() for p in rest], self.merges), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split_texts = [split(text) for text in texts]
        new = set().union(*(set(pieces).difference(self.known) for pieces in split_texts))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*split_texts)
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split_texts]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.token_sizes[tokens]
        written = sizes.cumsum()
        source = np.repeat(self.token_starts[tokens] - written + sizes, sizes)
        return self.token_bytes[source + np.arange(len(source))].tobytes()


@lru_cache(maxsize=2)
def _vocabulary(lines: Broadcast) -> Vocabulary:
    """One vocabulary per worker process, kept from task to task."""
    return Vocabulary(lines.value)


def _portions(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in turn, in lists of a few million characters or one longer text."""
    some, chars = [], 0
    for text in texts:
        if some and chars + len(text) > PORTION_CHARS:
            yield some
            some, chars = [], 0
        some.append(text)
        chars += len(text)
    yield some


def load_vocabulary(spark: SparkSession, rank_file: str) -> Broadcast:
    """The rank file, read where the job starts and sent to the executors (about 1 MB)."""
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of a whole text, as packed little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Texts that look like special tokens are ordinary text.
    """
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _vocabulary(vocabulary)
        for texts in batches:
            yield pd.Series([ids for some in _portions(texts) for ids in known.encode(some)], dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def decoded(ids: Column, vocabulary: Broadcast) -> Column:
    """UTF-8 bytes of packed token ids; the exact inverse of ``encoded``."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _vocabulary(vocabulary)
        for packed in batches:
            yield pd.Series([known.decode(p) for p in packed], dtype=object)

    return decode(ids)


def tokenize(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` (packed, see ``encoded``) and ``n_tokens`` in place of columns so named."""
    vocabulary = load_vocabulary(docs.sparkSession, rank_file)
    return (docs.withColumn("token_ids", encoded(F.col("text"), vocabulary))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: its token count, and digests of its ids and of the text they decode to.

    ``decoded_sha256`` equals the digest of the text itself, so a reader can check the round
    trip without the text.
    """
    vocabulary = load_vocabulary(docs.sparkSession, rank_file)
    return tokenize(docs.select("doc_id", "text"), rank_file).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"))
