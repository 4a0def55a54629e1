"""Cutting a corpus into shards of nearly equal bytes, copies of a text kept together.

Documents with equal texts form one atomic group, and groups are ordered by a
64-bit hash of the text. The shards are contiguous runs of that order whose
largest size is the smallest possible (a minimax partition): a binary search
over the capacity, where a capacity is feasible when filling each shard in
turn as far as it goes needs no more shards than there are. A group larger than
an equal share gets a shard of its own first, so that it doesn't leave others empty.

The groups themselves never reach the driver. Spark sums sizes over ranges of
the hash, and only those sums are searched. Ranges that may hold a cut are
then summed again in finer ranges, until each is a single group; from then on
the answer is exact. The number of sums depends on the number of shards, not
on the corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from semlake.llm.intermediate import written

#: Bytes counted for each document besides its text.
ROW_OVERHEAD = 16
#: Leading bits of the hash that the first pass and each further pass tell apart.
FIRST_BITS, MORE_BITS = 14, 6
#: Rows of a shard are numbered in this many independent parts.
SLOT_PARTS = 1024


class Range(NamedTuple):
    """Groups whose hashes lie between two values, and the sum of their sizes."""

    low: int
    high: int
    size: int


def _range_sums(rows: DataFrame, bits: int) -> list[Range]:
    """Sizes summed over runs of hashes that share their first ``bits`` bits."""
    part = F.shiftright("hash", 64 - bits).alias("part")
    sums = rows.groupBy(part).agg(F.min("hash"), F.max("hash"), F.sum("size"))
    return [Range(low, high, int(size)) for _, low, high, size in sums.collect()]


def _fill(sums: list[int], capacity: int, shards: int, beyond: int) -> list[int]:
    """Where each shard ends, as an index into the running sums, when filled in turn.

    ``beyond`` 0 ends a shard with the last range that fits. ``beyond`` 1 adds the range
    that fits in part, which no cut between groups can exceed.
    """
    ends, at = [], 0
    for _ in range(shards):
        at = min(bisect_right(sums, sums[at] + capacity) - 1 + beyond, len(sums) - 1)
        ends.append(at)
    return ends


def _least_capacity(sums: list[int], shards: int, beyond: int) -> int:
    """The smallest capacity with which ``shards`` take everything."""
    low, high = 0, sums[-1]
    while low < high:
        middle = (low + high) // 2
        if _fill(sums, middle, shards, beyond)[-1] == len(sums) - 1:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(rows: DataFrame, shards: int) -> list[int]:
    """The last hash of each shard but the final one, for ``rows`` of (hash, size).

    No other contiguous partition of the hash groups has a smaller largest shard.
    """
    bits = FIRST_BITS
    ranges = sorted(_range_sums(rows, bits))
    while True:
        sums = list(accumulate((r.size for r in ranges), initial=0))
        largest_group = max((r.size for r in ranges if r.low == r.high), default=0)
        enough = _least_capacity(sums, shards, beyond=0)
        needed = max(_least_capacity(sums, shards, beyond=1), largest_group)
        # Whatever the best capacity is, each cut lies between these two ends.
        between = zip(_fill(sums, needed, shards, beyond=0), _fill(sums, enough, shards, beyond=1), strict=True)
        unsure = {i for first, last in between for i in range(first, last) if ranges[i].low != ranges[i].high}
        if not unsure:
            ends = _fill(sums, enough, shards, beyond=0)
            return [ranges[end - 1].high for end in ends if 0 < end < len(ranges)]
        # Bounds only close in, so ranges that are still unsure come from the last pass.
        parts = [ranges[i].low >> (64 - bits) for i in sorted(unsure)]
        inside = rows.filter(F.shiftright("hash", 64 - bits).isin(parts))
        bits = min(64, bits + MORE_BITS)
        ranges = sorted([r for i, r in enumerate(ranges) if i not in unsure] + _range_sums(inside, bits))


def _oversized(rows: DataFrame, shards: int) -> list[int]:
    """Hashes of the groups that exceed an equal share of what the other shards hold."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("hash").agg(F.sum("size").alias("size"))
    alone = []
    for group in groups.orderBy(F.desc("size"), "hash").limit(shards).collect():
        if group["size"] * (shards - len(alone)) <= total:
            break
        alone.append(group["hash"])
        total -= group["size"]
    return alone


def shard_by_bytes(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per document with its shard (0 to ``shards`` - 1) and its slot there.

    ``docs`` needs ``doc_id`` and ``text``; other columns play no part. Returned are
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``law``
    (``bytes``), ``shard``, ``slot`` (from 0 without gaps) and ``grown_shard`` (always
    null: a further shard would move every cut).

    A null text counts as empty. Equal texts share a shard, however many there are. Repeated
    rows and repeated or null ids each get a slot of their own. No rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash")), "shard_sizes")
    alone = _oversized(rows, shards)
    rest = rows.filter(~F.col("hash").isin(alone)) if alone else rows
    shard = F.lit(0)
    for cut in minimax_cuts(rest, shards - len(alone)):
        shard = shard + (F.col("hash") > cut).cast("int")
    for number, group in enumerate(alone, start=shards - len(alone)):
        shard = F.when(F.col("hash") == group, number).otherwise(shard)
    placed = rows.select("*", shard.alias("shard"),
                         F.pmod(F.xxhash64("doc_id", "hash"), F.lit(SLOT_PARTS)).alias("part"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "hash")
    return placed.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
