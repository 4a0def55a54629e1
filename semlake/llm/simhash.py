"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has a bit where most hashes of a text's word shingles have it.
All fingerprints within the allowed distance are linked, none is missed:

- 64 bits fall into six blocks. Fingerprints that differ in at most four bits agree
  on two whole blocks, so each pair meets under one of fifteen block pairs.
- What meets is indexed in Gray order, where neighbours differ in few bits. Each upper
  node keeps the bits that all below it share. Two nodes are compared by their shared
  bits: too many differences rule out all pairs below them, and if even the bits not
  shared can't add up to too many, all below them are linked at once.

Copies share a fingerprint and count once. A block value that very many
fingerprints share is cut into slices, and every two slices meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from semlake.llm.components import connected_components
from semlake.llm.intermediate import written

HASH_SEED = 42
#: First bit and width of the six blocks.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: The largest distance for which two of six blocks always agree.
MOST_BITS = 4
#: Fingerprints that one task compares; a larger group is cut into slices.
TASK_FINGERPRINTS = 20_000
#: Children of an index node, and pairs of nodes compared at once.
FANOUT, PAIRS_AT_ONCE = 8, 1 << 16
#: Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, words_per_shingle: int) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 without words."""
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends)]
    line, last_words = b" ".join(words), ends[words_per_shingle - 1:] or ends[-1:]
    shingles = [line[a:b] for a, b in zip(starts, last_words, strict=False)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        some = hashes[at:at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """SimHash of each text; null and empty texts have 0."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype=np.int64)

    return simhash(F.coalesce(text, F.lit("")))


def _gray_rank(values: np.ndarray) -> np.ndarray:
    """Where each value stands in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ values >> np.uint64(shift)
    return values


class GrayIndex:
    """A tree over fingerprints in Gray order, one root for each block value.

    ``ones`` and ``any`` hold, level by level from the leaves up, the bits that all and that
    some fingerprints below a node have; where the two agree, the bit is shared.
    """

    def __init__(self, values: np.ndarray, blocks: np.ndarray) -> None:
        self.ones, self.any, self.firsts = [values], [values], []
        while len(blocks) > 1 and (blocks[1:] == blocks[:-1]).any():
            new = np.append(True, blocks[1:] != blocks[:-1])
            index = np.arange(len(blocks))
            new = (index - np.maximum.accumulate(np.where(new, index, 0))) % FANOUT == 0
            firsts = np.flatnonzero(new)
            self.ones.append(np.bitwise_and.reduceat(self.ones[-1], firsts))
            self.any.append(np.bitwise_or.reduceat(self.any[-1], firsts))
            self.firsts.append(np.append(firsts, len(blocks)))
            blocks = blocks[firsts]

    def linked(self, most_bits: int) -> np.ndarray:
        """For each fingerprint, the first of those that it's linked with, directly or not."""
        root = np.arange(len(self.ones[0]))
        level = len(self.firsts)
        nodes = np.arange(len(self.ones[level]))
        todo = [(level, nodes, nodes)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > PAIRS_AT_ONCE:
                todo.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
                a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
            ones, any_ = self.ones[level], self.any[level]
            unshared = (ones[a] ^ any_[a]) | (ones[b] ^ any_[b])
            differ = np.bitwise_count((ones[a] ^ ones[b]) & ~unshared)
            near = differ <= most_bits
            surely = near & (differ + np.bitwise_count(unshared) <= most_bits)
            if surely.any():
                _join(root, *self._all_below(level, a[surely], b[surely]))
            if level:
                rest = near & ~surely
                if rest.any():
                    todo.append((level - 1, *self._children(level, a[rest], b[rest])))
        return root

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a child of ``a`` and one of ``b``, once."""
        firsts, step = self.firsts[level - 1], np.arange(FANOUT)
        left, right = firsts[a][:, None, None] + step[:, None], firsts[b][:, None, None] + step
        valid = (left < firsts[a + 1][:, None, None]) & (right < firsts[b + 1][:, None, None]) & (left <= right)
        left, right = np.broadcast_arrays(left, right)
        return left[valid], right[valid]

    def _all_below(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links that connect all fingerprints below each pair of nodes."""
        first, other, end_a, end_b = a, b, a + 1, b + 1
        for firsts in reversed(self.firsts[:level]):
            first, other, end_a, end_b = firsts[first], firsts[other], firsts[end_a], firsts[end_b]
        sizes = np.concatenate((end_a - first, end_b - other))
        starts = np.concatenate((first, other))
        members = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes - starts, sizes)
        return members, np.repeat(np.concatenate((other, first)), sizes)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let linked fingerprints have the same root, the first of them."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _links_within(most_bits: int):
    """Links between the fingerprints of one task, as many as it takes to connect them."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["value"].to_numpy().view(np.uint64)
        blocks = rows["blocks"].to_numpy()
        order = np.lexsort((_gray_rank(values), blocks))
        values, blocks = values[order], blocks[order]
        root = GrayIndex(values, blocks).linked(most_bits)
        own = root != np.arange(len(root))
        return pd.DataFrame({"a": values[own].view(np.int64), "b": values[root[own]].view(np.int64)})

    return link


def link_fingerprints(values: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``value`` that differ in at most ``most_bits`` bits."""
    if most_bits > MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} bits can differ")
    block = [F.shiftrightunsigned("value", start).bitwiseAND((1 << width) - 1) for start, width in BLOCKS]
    pairs = F.array(*[F.lit(i).cast("long") * (1 << 22) + block[a] * (1 << 11) + block[b]
                      for i, (a, b) in enumerate(combinations(range(len(BLOCKS)), 2))])
    meeting = written(values.select("value", F.explode(pairs).alias("blocks")), "fingerprint_blocks")
    total = meeting.count()
    crowded = (meeting.groupBy("blocks").agg(F.count("*").alias("n")).filter(F.col("n") > TASK_FINGERPRINTS)
               .select("blocks", F.ceil(F.col("n") / TASK_FINGERPRINTS * 2).alias("slices")))
    own = F.pmod(F.xxhash64("value"), F.col("slices"))
    slices = F.when(F.col("slices").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("slices") - 1),
        lambda other: F.least(own, other) * F.col("slices") + F.greatest(own, other)))
    tasks = F.when(F.col("slices").isNull(), F.pmod(F.xxhash64("blocks"), F.lit(total // TASK_FINGERPRINTS + 1)))
    placed = meeting.join(crowded, "blocks", "left").select(
        "value", "blocks", tasks.otherwise(F.col("blocks")).alias("task"), F.explode(slices).alias("slice"))
    return placed.groupBy("task", "slice").applyInPandas(_links_within(most_bits), "a long, b long")


def _least_of_groups(prints: DataFrame, order: Column, most_bits: int) -> DataFrame:
    """Each distinct ``value`` with the smallest ``order`` of all rows that links lead to, as ``least``."""
    distinct = prints.groupBy("value").agg(F.min(order).alias("first"))
    components = connected_components(link_fingerprints(distinct.select("value"), most_bits))
    reached = distinct.join(components.withColumnRenamed("node", "value"), "value", "left").withColumn(
        "component", F.coalesce("component", "value"))
    smallest = reached.groupBy("component").agg(F.min("first").alias("least"))
    return reached.join(smallest, "component").select("value", "least")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Each document's fingerprint and the smallest ``doc_id`` that links lead to.

    ``docs`` needs ``doc_id`` and ``text``. Returned are ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``. Texts are compared in lower case (A-Z). Texts with fewer words than
    a shingle are one shingle; null, empty and blank texts have fingerprint zero, which links like any
    other. Repeated rows stay; an id that repeats counts as one document where its texts agree.
    """
    prints = written(docs.select("doc_id", fingerprints(F.col("text"), words_per_shingle).alias("value")), "fingerprints")
    groups = _least_of_groups(prints, F.col("doc_id"), most_bits).withColumnRenamed("least", "component_id")
    return prints.join(groups, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with exactly one row left of each group: the one with the smallest id.

    Rows without an id come last. Repeated rows are copies like any other, and rows that share an id
    but not a group don't affect each other.
    """
    value = fingerprints(F.col("text"), words_per_shingle)
    rows = written(docs.select(F.struct(*docs.columns).alias("doc"), value.alias("value"), F.xxhash64(*docs.columns).alias("content"))
                   .withColumn("row", F.monotonically_increasing_id()), "numbered_documents")
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "content", "row")
    kept = _least_of_groups(rows, order, most_bits).select("least.row").distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")
