"""Removing long passages that occur more than once anywhere in a corpus.

Texts are parsed into phrases at trigger positions that depend on nothing but the text around
them: the smallest rolling hash within a passage's length triggers. Each possible passage start
thus belongs to one trigger, and equal passages belong to equal triggers.

The phrases form a dictionary. A phrase whose trigger occurs once holds no repeated passage, and
one that occurs again as a whole holds only repeated ones; both are settled by counting. What is
left are the phrases at the edges of repeats. Each task sorts the suffixes of its part of this dictionary
by their bytes, and a suffix that stands beside an equal one, to the passage's length, is repeated.
A phrase reaches to the end of its last passage, so no order depends on the phrase that follows in the text.

Only phrases and places are shuffled for this, about one for seventy bytes. Texts move twice, packed:
to cut out the phrases at edges, and to apply the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semlake.llm.intermediate import written

#: Bytes that a repeated passage has at least.
PASSAGE = 200
#: Bytes whose hash can be a trigger.
GRAM = 64
#: Bytes parsed at once; longer texts are parsed in pieces that overlap.
PIECE = 1 << 20
#: Phrases that the parser hands on together.
PHRASES_AT_ONCE = 200_000
#: Phrases whose suffixes one task compares.
TASK_PHRASES = 10_000
#: Multiplier of the rolling hash, and the one that spreads its bits.
BASE, SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, powers of the multiplier, and their inverses (modulo 2**64)."""
    values = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
    size = PIECE + PASSAGE + 1
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(size, m, np.uint64)))
                        for m in (BASE, pow(BASE, -1, 1 << 64)))
    return values, powers, inverses


def _sums(data: np.ndarray) -> np.ndarray:
    values, powers, _ = _powers()
    return np.append(np.uint64(0), np.cumsum(values[data] * powers[:len(data)]))


def _hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of stretches of the text that ``sums`` were made from."""
    inverses = _powers()[2]
    mixed = (sums[ends] - sums[starts]) * inverses[:len(sums)][starts]
    mixed = (mixed ^ mixed >> np.uint64(32)) * SPREAD
    return mixed ^ mixed >> np.uint64(29)


def phrases(text: bytes) -> Iterator[dict[str, np.ndarray]]:
    """Phrases of a text: the passage starts ``first`` to ``last`` that share a trigger.

    ``trigger`` is the hash of the bytes there, ``phrase`` that of all bytes from the first start to
    the end of the last passage.
    """
    for at in range(0, len(text) - PASSAGE + 1, PIECE):
        data = np.frombuffer(text, np.uint8)[at:at + PIECE + PASSAGE - 1]
        sums = _sums(data)
        grams = _hashes(sums, slice(0, len(data) - GRAM + 1), slice(GRAM, None))
        place_bits = np.uint64(2 * PIECE - 1)
        least = grams & ~place_bits | np.arange(len(grams), dtype=np.uint64)
        width, reach = PASSAGE - GRAM + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        rest = width - reach
        least = np.minimum(least[:len(least) - rest], least[rest:])
        triggers = (least & place_bits).astype(np.int64)
        first = np.flatnonzero(np.append(True, triggers[1:] != triggers[:-1]))
        last = np.append(first[1:], len(triggers)) - 1
        yield {"first": first + at, "last": last + at, "trigger": grams[triggers[first]].view(np.int64),
               "phrase": _hashes(sums, first, last + PASSAGE).view(np.int64)}


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The phrases of all texts, in frames of limited size."""
    found, size = [], 0
    for docs in batches:
        for row, text in zip(docs["row"], docs["text"], strict=True):
            for piece in phrases(text.encode()):
                rows = len(piece["first"])
                found.append({"row": np.full(rows, row), **piece})
                size += rows
                if size >= PHRASES_AT_ONCE:
                    yield _joined(found)
                    found, size = [], 0
    if found:
        yield _joined(found)


def _joined(found: list[dict[str, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate([piece[name] for piece in found]) for name in found[0]})


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of each listed phrase."""
    unpack = zstandard.ZstdDecompressor().decompress
    for docs in batches:
        cut = []
        for row, packed, places in zip(docs["row"], docs["packed"], docs["places"], strict=True):
            text = unpack(packed)
            cut.extend((p["task"], p["crowded"], row, p["first"], text[p["first"]:p["last"] + PASSAGE]) for p in places)
        yield pd.DataFrame(cut, columns=["task", "crowded", "row", "first", "bytes"])


def _starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All passages in phrases of these sizes: the phrase, the start in it, and the start in all phrases joined."""
    counts = sizes - PASSAGE + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(owner)) - np.repeat(counts.cumsum() - counts, counts)
    return owner, start, start + (sizes.cumsum() - sizes)[owner]


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct ones."""
    order = keys.argsort()
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.append(0, (ordered[1:] != ordered[:-1]).cumsum())
    return ranks


def _suffix_order(text: bytes, starts: np.ndarray) -> np.ndarray:
    """Keys that are ordered like the passages at ``starts``, and equal where their bytes are.

    All suffixes of the text are put in order by their first 8 bytes, then by twice as many, and so on.
    """
    reach = 8
    ranks = _ranks(np.ndarray(len(text) - reach + 1, ">u8", text, strides=(1,)).astype(np.uint64))
    while 2 * reach <= PASSAGE:
        ranks = _ranks(ranks[:-reach] << 32 | ranks[reach:])
        reach *= 2
    return ranks[starts] << 32 | ranks[starts + PASSAGE - reach]


def _compare(phrases_: pd.DataFrame) -> pd.DataFrame:
    """Passage starts whose suffix has an equal neighbour in the order of all suffixes of the task."""
    owner, start, at = _starts(phrases_["bytes"].str.len().to_numpy())
    keys = _suffix_order(b"".join(phrases_["bytes"]), at)
    order = keys.argsort()
    equal = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    return _runs(phrases_["row"].to_numpy()[owner[repeated]], (start + phrases_["first"].to_numpy()[owner])[repeated])


def _runs(rows: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """Neighbouring starts in a text as one run."""
    new = np.append(True, (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1))[:len(rows)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows))[:len(first)] - 1
    return pd.DataFrame({"row": rows[first], "first": starts[first], "last": starts[last]})


def _each_suffix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A fingerprint of each passage."""
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            some = batch[begin:begin + 1000]
            owner, start, at = _starts(some["bytes"].str.len().to_numpy())
            hashes = _hashes(_sums(np.frombuffer(b"".join(some["bytes"]), np.uint8)), at, at + PASSAGE)
            yield pd.DataFrame({"row": some["row"].to_numpy()[owner], "first": start + some["first"].to_numpy()[owner],
                                "suffix": hashes.view(np.int64)})


def _row_id() -> Column:
    """Names a text within the corpus; rows that agree in id and text share it."""
    return F.xxhash64("doc_id", "text").alias("row")


def _packed_texts(docs: DataFrame) -> DataFrame:
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor().compress
        return texts.map(lambda text: compress(text.encode()))

    return docs.select("doc_id", _row_id(), pack(F.coalesce("text", F.lit(""))).alias("packed"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Runs of passage starts (row, first, last) whose passage also starts elsewhere."""
    texts = docs.filter(F.octet_length("text") >= PASSAGE)
    parsed = written(texts.select(_row_id(), "text").mapInPandas(
        _parse, "row long, first long, last long, trigger long, phrase long"), "phrases")
    dictionary = written(parsed.groupBy("trigger", "phrase").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("place")), "phrase_dictionary")
    again = parsed.join(dictionary.filter("n > 1").select("trigger", "phrase"), ["trigger", "phrase"])
    edges = dictionary.groupBy("trigger").agg(F.count("*").alias("phrases")).filter("phrases > 1").select("trigger")
    places = written(dictionary.join(edges, "trigger").select("trigger", "place"), "edge_phrases")

    tasks = F.lit(places.count() // TASK_PHRASES + 1)
    crowded = places.groupBy("trigger").count().filter(F.col("count") > TASK_PHRASES).select("trigger", F.lit(True).alias("crowded"))
    listed = places.join(crowded, "trigger", "left").select(
        "place.row", F.struct(F.pmod(F.xxhash64("trigger"), tasks).alias("task"), F.coalesce("crowded", F.lit(False)).alias("crowded"),
                              "place.first", "place.last").alias("place"))
    per_text = listed.groupBy("row").agg(F.collect_list("place").alias("places"))
    packed = _packed_texts(texts).select("row", "packed").join(per_text, "row").dropDuplicates(["row"])
    cut = written(packed.mapInPandas(_cut_out, "task long, crowded boolean, row long, first long, bytes binary"), "edge_texts")
    found = cut.filter("not crowded").groupBy("task").applyInPandas(_compare, "row long, first long, last long")
    # A trigger that very many different phrases share: its suffixes are counted one by one over all tasks.
    suffixes = cut.filter("crowded").mapInPandas(_each_suffix, "row long, first long, suffix long")
    equal = suffixes.groupBy("suffix").count().filter("count > 1").select("suffix")
    more = suffixes.join(equal, "suffix").select("row", "first", F.col("first").alias("last"))
    runs = ["row", "first", "last"]
    return again.select(runs).unionByName(found).unionByName(more)


def _keep(text: bytes, runs: list | None) -> tuple[bytes, int]:
    """The text without the passages that start in ``runs``, and the number of stretches removed."""
    if runs is None or not len(runs):
        return text, 0
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, [run["first"] for run in runs], 1)
    np.add.at(change, [run["last"] + PASSAGE for run in runs], -1)
    removed = change.cumsum()[:-1] > 0
    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), spans


def _with_runs(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``texts`` (with ``row``) and the runs of repeated passage starts in each."""
    runs = repeated_passages(docs).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    return texts.join(runs, "row", "left")


def passage_removals(docs: DataFrame) -> DataFrame:
    """Per document, what is left without its repeated passages.

    Every byte goes that lies in a string of 200 bytes which also starts anywhere else, be it in the same
    document; passages end with their document. ``docs`` needs ``doc_id`` and ``text``. Returned are
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept_sha256``. A null
    text counts as empty. Repeated rows repeat each other's passages.
    """
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for texts in batches:
            out = []
            for doc_id, packed, runs in zip(texts["doc_id"], texts["packed"], texts["runs"], strict=True):
                text = unpack(packed)
                kept, spans = _keep(text, runs)
                out.append((doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _with_runs(docs, _packed_texts(docs)).select("doc_id", "packed", "runs").mapInPandas(remove, schema)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with texts that lack every repeated passage.

    Where a passage begins or ends inside a character, the rest of that character goes too. A null text stays null.
    """
    @F.pandas_udf("string")
    def kept(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([text if own is None else _keep(text.encode(), own)[0].decode(errors="ignore")
                          for text, own in zip(texts, runs, strict=True)], dtype=object)

    texts = docs.select(F.struct(*docs.columns).alias("doc"), _row_id())
    cleaned = _with_runs(docs, texts).withColumn("text", kept("doc.text", "runs"))
    return cleaned.select(*[F.col("text") if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns])
