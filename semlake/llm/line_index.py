"""Dropping lines that several documents share, over a corpus that grows and shrinks.

A line's key is the line without blanks at its ends and with A-Z in lower case. Of all documents
that hold a key, only the one with the smallest id keeps its lines; short lines always stay.

A ``LineIndex`` remembers who holds what, in a folder:

* ``references`` -- one row for each key and document, and ``removed`` -- documents that left again.
* ``counts`` -- of each key in two or more documents, the number of references and the first holder. They are exact.
* ``filters`` -- the keys of ``counts`` as cuckoo filters, one for each shard of the keys.

Most lines are in one document only. The filters, two bytes a key, sort those out where the references are
read, so that only lines of shared keys are shuffled and compared with the exact counts. When documents leave,
keys that are no longer shared leave the filters too, and the last holder gets its lines back.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semlake.llm.cuckoo import FULL, CuckooFilter
from semlake.llm.intermediate import written
from semlake.session import run_dir

#: Code points that a line's key has at least; shorter lines are never dropped.
SHORTEST = 10
#: Bytes of filters that tasks get at once. Larger ones are tested shard by shard, in several passes.
FILTER_BYTES = 64_000_000
#: Keys with more than this share of all references are joined apart; there can't be more than its inverse.
HOT_SHARE = 0.001

BLANKS = " \t\n\v\f\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

REFERENCES = "doc_id long, key binary, shard int, number int"
REMOVED = "doc_id long, until int"
COUNTS = "key binary, shard int, first_doc long, references long"
FILTERS = "shard int, slots binary, rest array<long>"
VERSIONS = "number int, references array<string>, removed array<string>, counts array<string>, filters array<string>"


def line_keys(docs: DataFrame) -> DataFrame:
    """The distinct keys of each document's lines: ``doc_id``, ``key`` (their MD5) and ``shard`` (0 to 255)."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    keys = F.array_distinct(F.filter(lines, lambda line: F.char_length(line) >= SHORTEST))
    return (docs.select(F.col("doc_id").cast("long"), F.explode(keys).alias("line"))
            .select("doc_id", F.md5("line").alias("digest"))
            .select("doc_id", F.unhex("digest").alias("key"), F.conv(F.left("digest", F.lit(2)), 16, 10).cast("int").alias("shard")))


def _update_filter(_: tuple, stored: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after keys were added to it (``added``) or removed from it."""
    added = changes["added"].to_numpy(bool)
    hashes = changes["hash"].to_numpy(np.int64)
    if len(stored):
        found = CuckooFilter(stored["slots"][0], stored["rest"][0])
    else:
        found = CuckooFilter.sized_for(int(added.sum()))
    found.remove(hashes[~added])
    found.add(hashes[added])
    shard = (changes if len(changes) else stored)["shard"][0]
    return pd.DataFrame({"shard": [shard], "slots": [found.table.tobytes()], "rest": [found.rest]})


def _passes(tables: Broadcast) -> Callable[..., Column]:
    """A function of a key's hash and shard that tells whether the shard's filter may hold the key."""
    def passes(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        filters = {shard: CuckooFilter(*stored) for shard, stored in tables.value.items()}
        for hashes, shards in batches:
            found = np.zeros(len(hashes), bool)
            for shard, rows in shards.groupby(shards).indices.items():
                if shard in filters:
                    found[rows] = filters[shard].contains(hashes.to_numpy()[rows])
            yield pd.Series(found)

    return F.pandas_udf(passes, "boolean")


class LineIndex:
    """Which documents hold which lines. Every change is a new version; one that fails changes nothing."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        """A new, empty index that will be kept in ``folder``."""
        self.spark, self.folder, self.number = spark, folder.rstrip("/"), 0
        self.paths: dict[str, list[str]] = {"references": [], "removed": [], "counts": [], "filters": []}

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """The latest version of the index in ``folder``."""
        index = cls(spark, folder)
        last = spark.read.schema(VERSIONS).parquet(f"{index.folder}/versions").orderBy(F.desc("number")).first()
        index.number, index.paths = last["number"], {name: list(last[name]) for name in index.paths}
        return index

    def _table(self, name: str, schema: str) -> DataFrame:
        paths = self.paths[name]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _store(self, df: DataFrame, name: str) -> str:
        """Write a part of the next version."""
        path = run_dir(self.spark, name, self.folder)
        df.write.parquet(path)
        return path

    def references(self) -> DataFrame:
        """The keys of all documents that are still there."""
        rows = self._table("references", REFERENCES)
        if not self.paths["removed"]:
            return rows
        removed = self._table("removed", REMOVED).groupBy(F.col("doc_id").alias("gone")).agg(F.max("until").alias("until"))
        return rows.join(removed, F.col("doc_id").eqNullSafe(F.col("gone")) & (F.col("number") <= F.col("until")), "left_anti")

    def insert(self, docs: DataFrame) -> None:
        """Add the documents (``doc_id``, ``text``). Rows of one id, or of none, are one document."""
        earlier = self.references() if self.paths["references"] else None
        new = self._store(line_keys(docs).withColumn("number", F.lit(self.number + 1))
                          .sortWithinPartitions("shard"), "references")
        rows = touched = self.spark.read.schema(REFERENCES).parquet(new)
        if earlier is not None:
            rows = rows.unionByName(earlier.join(touched.select("key").distinct(), "key", "left_semi"))
        self._change(rows, {"references": [*self.paths["references"], new]}, touched)

    def delete(self, doc_ids: DataFrame) -> None:
        """Take out the documents with the ids in column ``doc_id``; lines that they alone kept come back elsewhere."""
        gone = self._store(doc_ids.select(F.col("doc_id").cast("long"), F.lit(self.number).alias("until")).distinct(), "removed")
        ids = self.spark.read.schema(REMOVED).parquet(gone).select(F.col("doc_id").alias("gone"))
        held = self._shared_references()
        touched = written(held.join(ids, F.col("doc_id").eqNullSafe(F.col("gone")), "left_semi").select("key", "shard").distinct(),
                          "touched_lines")
        self.paths = {**self.paths, "removed": [*self.paths["removed"], gone]}
        self._change(self.references().join(touched, ["key", "shard"], "left_semi"), {}, touched)

    def _change(self, rows: DataFrame, paths: dict[str, list[str]], touched: DataFrame) -> None:
        """Store the next version: ``rows`` are all references to the keys that ``touched`` names."""
        before = self._table("counts", COUNTS)
        first, missing = F.min("doc_id"), F.count_if(F.col("doc_id").isNull())
        shared = (first < F.max("doc_id")) | (first.isNotNull() & (missing > 0))
        now = rows.groupBy("key", "shard").agg(first.alias("first_doc"), F.count("*").alias("references"), shared.alias("shared"))
        now = now.filter("shared").drop("shared")
        if self.paths["counts"]:
            now = now.unionByName(before.join(touched.select("key").distinct(), "key", "left_anti"))
        counts = self._store(now, "counts")
        after = self.spark.read.schema(COUNTS).parquet(counts)

        keys = {r["shard"]: r["count"] for r in after.groupBy("shard").count().collect()}
        filters = self._table("filters", FILTERS)
        room = {r["shard"]: r["slots"] for r in filters.select("shard", (F.length("slots") / 2).alias("slots")).collect()}
        fitting = [shard for shard, slots in room.items() if keys.get(shard, 0) <= slots * FULL]
        kept = F.col("shard").isin(fitting)
        hashed = ["shard", F.xxhash64("key").alias("hash")]
        changes = after.filter(~kept).select(*hashed, F.lit(True).alias("added"))
        if fitting:
            for left, right, added in ((after, before, True), (before, after, False)):
                changes = changes.unionByName(left.filter(kept).join(right, "key", "left_anti").select(*hashed, F.lit(added).alias("added")))
        updated = filters.filter(kept).groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_update_filter, FILTERS)
        self.paths = {**self.paths, **paths, "counts": [counts], "filters": [self._store(updated, "filters")]}
        self.number += 1
        (self.spark.createDataFrame([(self.number, *self.paths.values())], VERSIONS)
         .coalesce(1).write.mode("append").parquet(f"{self.folder}/versions"))

    def _shared_references(self) -> DataFrame:
        """References whose key passes the filters: all of shared lines, and a few others."""
        filters = self._table("filters", FILTERS)
        sizes = filters.select("shard", F.length("slots").alias("bytes")).orderBy("shard").collect()
        passes, size = [[]], 0
        for row in sizes:
            if size + row["bytes"] > FILTER_BYTES and passes[-1]:
                passes.append([])
                size = 0
            passes[-1].append(row["shard"])
            size += row["bytes"]
        target = run_dir(self.spark, "shared_references", self.folder)
        for shards in passes:
            some = F.col("shard").isin(shards)
            tables = self.spark.sparkContext.broadcast(
                {r["shard"]: (bytes(r["slots"]), r["rest"]) for r in filters.filter(some).collect()})
            rows = self.references().filter(some).filter(_passes(tables)(F.xxhash64("key"), "shard"))
            rows.write.mode("append").parquet(target)
            tables.destroy()
        return self.spark.read.schema(REFERENCES).parquet(target)

    def dropped_keys(self) -> DataFrame:
        """For each document that must drop lines, ``doc_id`` and the ``keys`` of these lines."""
        held, counts = self._shared_references(), self._table("counts", COUNTS).select("key", "first_doc", "references")
        # Each hot key has more than this many of the references, so there are few of them, however large the corpus.
        hot = F.col("references") > F.lit(held.count() * HOT_SHARE)
        few = F.broadcast(counts.filter(hot))
        found = held.join(few, "key").unionByName(held.join(few, "key", "left_anti").join(counts.filter(~hot), "key"))
        dropped = found.filter(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        return dropped.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def without_shared_lines(self, docs: DataFrame) -> DataFrame:
        """``docs``, which the index holds, without the lines that an earlier document has.

        Adds ``n_lines`` (before dropping) and ``n_dropped``; columns of these names are replaced. A missing
        text is one empty line. Lines keep their order and their own blanks and case.
        """
        dropped = self.dropped_keys().select(F.col("doc_id").alias("_doc"), F.col("keys").alias("_keys"))
        joined = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
        keep_lines = F.pandas_udf(_keep_lines, "text string, n_lines long, n_dropped long")
        result = joined.withColumn("_kept", keep_lines(F.coalesce("text", F.lit("")), "_keys"))
        return result.withColumns({"text": F.col("_kept.text"), "n_lines": F.col("_kept.n_lines"),
                                   "n_dropped": F.col("_kept.n_dropped")}).drop("_doc", "_keys", "_kept")


def _keep_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Each text without the lines of its dropped keys, with its lines and those dropped."""
    for texts, dropped in batches:
        rows = []
        for text, keys in zip(texts, dropped, strict=True):
            lines = text.split("\n")
            kept = lines
            if keys is not None:
                keys = set(keys)
                kept = [line for line in lines if len(key := line.strip(BLANKS).translate(LOWER)) < SHORTEST
                        or hashlib.md5(key.encode(), usedforsecurity=False).digest() not in keys]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """All ``docs`` without the lines that a document with a smaller id has too (see ``LineIndex``)."""
    index = LineIndex(docs.sparkSession, run_dir(docs.sparkSession, "line_index"))
    index.insert(docs)
    return index.without_shared_lines(docs)
