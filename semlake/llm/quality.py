"""A quality classifier: gradient-boosted trees over statistics of a document's text.

The statistics are binned, so that a tree's splits come from histograms of gradients. The trees are
complete and stored as flat arrays; a batch of documents goes down all of them level by level.

The classifier is fitted where the job starts, on a bounded sample of labelled documents whose
statistics Spark gathers. Scoring reads every document's whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE_ROWS = 20_000
TREES, DEPTH, LEARNING_RATE, BINS = 60, 4, 0.2, 64
#: Added to the summed curvature of a leaf, and the least curvature on either side of a split.
SMOOTHING, LEAST_CURVATURE = 1.0, 1.0

STATISTICS = (
    "words", "lines", "word_size", "line_size", "upper", "digits", "symbols", "stops", "commas", "shouts", "bars",
    "other_marks", "distinct_words", "distinct_lines", "distinct_pairs", "capitalised", "marked_words", "longest_word")


def statistics(text: str) -> list[float]:
    """The values of ``STATISTICS``: sizes as they are, and shares of characters, words or lines."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = lambda chars: float(count[list(chars)].sum()) / len(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    number = len(words)
    letters = text.split()
    return [
        number, len(lines), sum(map(len, words)) / number, number / len(lines),
        sum(map(str.isupper, letters)) / number, share(b"0123456789"), share(b"#*$%&<>"), share(b"."), share(b",;:"), share(b"!?"),
        share(b"|"), share(b"()[]{}=+_/\\@~^`\"'-"), len(set(words)) / number, len(set(lines)) / len(lines),
        len(set(zip(words, words[1:], strict=False))) / max(number - 1, 1), sum(map(str.istitle, letters)) / number,
        sum(not word.isalnum() for word in letters) / number, max(map(len, words))]


class Forest(NamedTuple):
    """Trees as arrays: tree by node in heap order, then tree by leaf."""

    edges: np.ndarray  # statistic by bin
    features: np.ndarray
    bins: np.ndarray
    leaves: np.ndarray
    start: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of the positive label for rows of statistics."""
        binned = _binned(values, self.edges)
        rows, total = np.arange(len(values)), np.full(len(values), self.start)
        for features, bins, leaves in zip(self.features, self.bins, self.leaves, strict=True):
            node = np.zeros(len(values), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (binned[rows, features[node]] > bins[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def _binned(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, v) for e, v in zip(edges, values.T, strict=True)], axis=1)


def fit(values: np.ndarray, labels: np.ndarray) -> Forest:
    """Boosted trees for labels of 0 and 1; without rows, every score is one half."""
    width = len(STATISTICS)
    inner = 2**DEPTH - 1
    forest = Forest(np.zeros((width, BINS - 1)), np.zeros((TREES, inner), np.int64), np.full((TREES, inner), BINS),
                    np.zeros((TREES, inner + 1)), 0.0)
    if not len(values):
        return forest
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    forest = forest._replace(edges=np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T, start=float(np.log(mean / (1 - mean))))
    binned = _binned(values, forest.edges)
    total = np.full(len(labels), forest.start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            place = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            sums = [np.bincount(place.ravel(), np.repeat(by, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
                    for by in (slope, curve)]
            (below, weight), (all_slope, all_weight) = sums, (s[:, :, -1:] for s in sums)
            gain = below**2 / (weight + SMOOTHING) + (all_slope - below)**2 / (all_weight - weight + SMOOTHING)
            gain[(weight < LEAST_CURVATURE) | (all_weight - weight < LEAST_CURVATURE)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            found = gain.reshape(nodes, -1).max(1) > 0
            forest.features[tree, first:first + nodes] = best // BINS
            forest.bins[tree, first:first + nodes] = np.where(found, best % BINS, BINS)
            node = 2 * node + 1 + (binned[np.arange(len(node)), forest.features[tree, node]] > forest.bins[tree, node])
        leaf = node - inner
        steps = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + SMOOTHING)
        forest.leaves[tree] = LEARNING_RATE * steps
        total += forest.leaves[tree, leaf]
    return forest


def _measured(docs: DataFrame, *others: str) -> DataFrame:
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts], dtype=object)

    return docs.select(*others, measure(F.coalesce("text", F.lit(""))).alias("statistics"))


def fit_on(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Fit on at most ``sample_rows`` of ``labels`` (doc_id and label 0 or 1), chosen by a hash of the id.

    If several documents have the same id, the first text by its characters counts.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = _measured(texts, "doc_id", "label").toPandas().sort_values(["doc_id", "label"])
    return fit(np.array(rows["statistics"].tolist()).reshape(-1, len(STATISTICS)), rows["label"].to_numpy(np.float64))


def scored(text: Column, forest: Forest) -> Column:
    """Score of each text from 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([statistics(t) for t in texts], np.float64).reshape(-1, len(STATISTICS))
            yield pd.Series(forest.scores(values))

    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def _known(labels: DataFrame) -> DataFrame:
    return labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``held_out``, ``score`` (higher: better) and ``predicted``, 1 from a score of one half.

    ``labels`` has ``quality`` 0 or 1 for some ``doc_id``; labels of held-out documents are never read. Only the
    text decides the score. Null and empty texts score alike, repeated rows too.
    """
    score = scored(F.col("text"), fit_on(docs, _known(labels)))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score under one half."""
    return docs.filter(scored(docs["text"], fit_on(docs, _known(labels))) >= 0.5)
