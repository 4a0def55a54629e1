"""Beginnings that conversations share, as a tree of turns.

A node stands for a sequence of turns (role and text) with which at least one conversation begins. What is
below it tells how often a cached prefix would be used again, and what sharing it saves.

A turn's id has a fixed width: the MD5 of role and text, then the length of the text, both with the
highest byte first. A conversation is the string of its ids. The distinct strings are sorted into ranges, and
each task builds an adaptive radix tree over one range, so conversations with the same first turn
are spread over as many tasks as they need. Only beginnings that reach over the border of two ranges are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from semlake.llm.intermediate import written
from semlake.llm.radix_tree import RadixTree

#: Bytes of a turn's id: its digest and the length of its text.
DIGEST_BYTES, LENGTH_BYTES = 16, 4
WIDTH = DIGEST_BYTES + LENGTH_BYTES
#: Bytes of distinct conversations, as strings of ids, that one task puts in a tree.
RANGE_BYTES = 4_000_000

PARTS = ("node binary, parent binary, depth int, smallest long, parent_smallest long, members long, children long, "
         "leaves long, repeated long, once long, open boolean, parent_open boolean")


def turn_strings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as the string of its turns' ids: ``conv_id`` and ``ids``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; missing turn numbers come first, equal ones in the order of
    their ids, and a missing role or text is empty. Rows without a ``conv_id`` belong to no conversation.
    ``conversations`` (``conv_id``) adds conversations without turns.
    Only the ids of a conversation, 20 bytes a turn, have to fit in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ident = F.concat(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text)),
                     F.lpad(F.hex(F.char_length(text)), 2 * LENGTH_BYTES, "0"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", ident.alias("id"))))
    strings = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(ordered["id"], "")).alias("ids"))
    if conversations is not None:
        strings = (conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(strings, "conv_id", "left")
                   .select("conv_id", F.coalesce("ids", F.lit(b"")).alias("ids")))
    return strings


def _shared_ids(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many ids two strings begin with in common; -1 if one of them is missing."""
    def shared(a: bytes | None, b: bytes | None) -> int:
        if a is None or b is None:
            return -1
        size = min(len(a), len(b)) // WIDTH * WIDTH
        differs = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
        return int(differs.argmax() if differs.any() else size) // WIDTH
    return pd.Series([shared(a, b) for a, b in zip(left, right, strict=True)], dtype="int32")


def _range_nodes(strings: pd.DataFrame, before: int, after: int) -> pd.DataFrame:
    """The nodes of one range's tree, where the first string shares ``before`` turns with the range before,
    and the last one ``after`` turns with the next (-1: there is none).

    What an earlier range has counted isn't counted again, so that sums over all ranges are right.
    """
    tree = RadixTree(WIDTH)
    for ids, members, smallest in zip(strings["ids"], strings["members"], strings["smallest"], strict=True):
        tree.insert(ids, members, smallest)
    parents, depths, digests, last_ids, branches = zip(*tree.id_nodes(), strict=True)
    size = len(parents)
    lengths = np.array([int.from_bytes(last[DIGEST_BYTES:]) for last in last_ids], np.int64)
    members = np.array([branch.count for branch in branches], np.int64)

    # Nodes come parents first and in key order: the first string's path leads, and the last string's ends there.
    new, is_open = np.ones(size, np.int64), np.zeros(size, bool)
    new[:before + 1], is_open[:before + 1] = 0, True
    children, leaves = [0] * size, [0] * size
    step, continues = size - 1, after == depths[-1]
    while step >= 0:
        is_open[step] |= depths[step] <= after
        step = parents[step]
    repeated, once = (members * lengths).tolist(), (new * lengths).tolist()
    inner = set(parents)
    for i in range(size - 1, -1, -1):
        if i not in inner and not (i == size - 1 and continues):
            leaves[i] = 1
        if i:
            parent = parents[i]
            children[parent] += int(new[i])
            leaves[parent] += leaves[i]
            repeated[parent] += repeated[i]
            once[parent] += once[i]
    smallest = [branch.smallest for branch in branches]
    return pd.DataFrame({
        "node": digests, "parent": [None] + [digests[p] for p in parents[1:]], "depth": depths, "smallest": smallest,
        "parent_smallest": pd.Series([None] + [smallest[p] for p in parents[1:]], dtype="Int64"), "members": members,
        "children": children, "leaves": leaves, "repeated": repeated, "once": once, "open": is_open,
        "parent_open": [False] + [bool(is_open[p]) for p in parents[1:]]})


def prefix_nodes(strings: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each node of the tree over ``strings`` (``conv_id``, ``ids``); none if there are no conversations.

    ``node`` is the MD5 of the ids that lead there, ``conv_id`` the smallest member, ``parent_conv_id`` that of the node above,
    ``n_convs`` the members, ``n_children`` the nodes right below, ``n_leaves`` the nodes in the subtree without
    children. ``saved_tokens`` adds up, over the subtree, the characters of a node's last text for each member but one.
    """
    distinct = written(strings.groupBy("ids").agg(F.count("*").alias("members"), F.min("conv_id").alias("smallest")), "distinct_turn_strings")
    size = distinct.agg(F.sum(F.length("ids"))).first()[0] or 0
    ranges = written(distinct.repartitionByRange(1 + size // range_bytes, "ids").withColumn("range", F.spark_partition_id())
                     .sortWithinPartitions("ids"), "turn_string_ranges")
    # One row a range, so the window over all of them is small.
    neighbours = Window.orderBy("range")
    shared = F.pandas_udf(_shared_ids, "int")
    borders = {row["range"]: (row["before"], row["after"]) for row in
               ranges.groupBy("range").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
               .select("range", "first", "last", F.lag("last").over(neighbours).alias("previous"), F.lead("first").over(neighbours).alias("next"))
               .select("range", shared("previous", "first").alias("before"), shared("last", "next").alias("after")).collect()}

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _range_nodes(rows.sort_values("ids"), *borders[key[0]])

    parts = written(ranges.groupBy("range").applyInPandas(build, PARTS), "turn_tree_parts")
    sums = [F.sum(name).alias(name) for name in ("members", "children", "leaves", "repeated", "once")]
    merged = (parts.filter("open").groupBy("node", "parent", "depth").agg(F.min("smallest").alias("smallest"), *sums)
              .withColumns({"parent_smallest": F.lit(None).cast("long"), "parent_open": F.col("parent").isNotNull()}))
    merged = written(merged, "turn_tree_borders")
    above = merged.select(F.col("node").alias("parent"), F.col("smallest").alias("above"))
    whole = parts.filter("NOT open").drop("open")
    inside = whole.filter("NOT parent_open").withColumn("above", F.col("parent_smallest"))
    border = whole.filter("parent_open").unionByName(merged)
    # The root is above very many nodes. It is looked up apart, so the join has no hot key.
    root = F.col("depth") <= 1
    smallest_of_all = distinct.agg(F.min("smallest")).first()[0]
    top = border.filter(root).withColumn("above", F.when(F.col("depth") == 1, F.lit(smallest_of_all).cast("long")))
    nodes = inside.unionByName(top).unionByName(border.filter(~root).join(above, "parent", "left"), allowMissingColumns=True)
    return nodes.select("node", F.col("smallest").alias("conv_id"), "depth", F.col("above").alias("parent_conv_id"),
                        F.col("members").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
                        (F.col("repeated") - F.col("once")).alias("saved_tokens"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per node, a digest of its numbers joined by commas, from rows in order; one node's rows are never held together."""
    node, digest = None, None
    for rows in batches:
        done = []
        for found, ids in rows.groupby("node", sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if found == node:
                digest.update(b"," + text)
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = found, sha256(text)
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def end_digests(strings: DataFrame) -> DataFrame:
    """For each ``node`` where conversations end, the SHA-256 of their ids, ascending and joined by commas."""
    ends = strings.select(F.unhex(F.md5("ids")).alias("node"), "conv_id")
    return (ends.repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInPandas(_digests, "node binary, ends_sha256 string"))
