"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves a sample of the vectors again and again, by the difference of two of them. A query
searches all trees at once: one priority queue holds branches of every tree, and the one least far on the
other side of a split comes next. All vectors in the opened leaves are then ranked by their exact inner product.

With one more component, which makes all vectors equally long, the largest inner product is the smallest distance. How
many leaves a query opens follows from the sample: the query's nearest vectors there are known, and it goes on until all of them lie in
open leaves. The true neighbours are nearer still. So a few leaves are enough where vectors form clusters, and more are opened where they don't.

The trees are fitted on a bounded sample where the job starts; every vector is put into its leaves by
Spark, and leaves are searched as groups. Vectors that occur many times count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semlake.llm.intermediate import written

#: Vectors that the trees are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Trees, the vectors that a leaf should hold, and the most times that a tree halves its sample.
TREES, LEAF_ROWS, DEEPEST = 6, 400, 10
#: Vectors of one leaf that a task holds; a larger leaf is searched in parts.
TASK_ROWS = 50_000
#: Queries scored at once.
QUERIES_AT_ONCE = 256


class Tree(NamedTuple):
    """Splits in heap order: node n has the children 2n + 1 (below) and 2n + 2 (above)."""

    normals: np.ndarray
    offsets: np.ndarray

    def sides(self, vectors: np.ndarray) -> np.ndarray:
        """How far each vector lies above each split."""
        return vectors @ self.normals.T - self.offsets


def fit_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Split the sample in halves ``depth`` times."""
    tree = Tree(np.zeros((2**depth - 1, sample.shape[1])), np.zeros(2**depth - 1))
    members = {0: sample}
    for node in range(2**depth - 1):
        own = members.pop(node)
        normal = np.subtract(*own[rng.choice(len(own), 2, replace=False)]) if len(own) > 1 else np.zeros(sample.shape[1])
        if not normal.any():
            normal = rng.normal(size=sample.shape[1])
        normal /= np.linalg.norm(normal)
        along = own @ normal
        tree.normals[node] = normal
        tree.offsets[node] = np.median(along) if len(own) else 0
        above = along > tree.offsets[node]
        members[2 * node + 1], members[2 * node + 2] = own[~above], own[above]
    return tree


def leaves(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector, from 0."""
    above = tree.sides(vectors) > 0
    node = np.zeros(len(vectors), np.int64)
    while node.size and node[0] < len(tree.offsets):
        node = 2 * node + 1 + above[np.arange(len(node)), node]
    return node - len(tree.offsets)


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component, which makes each as long as the longest of all."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))])


def nearest_of(sample: np.ndarray, queries: np.ndarray, number: int) -> np.ndarray:
    """For each query, which vectors of the sample have the largest inner product."""
    number = min(number, len(sample))
    return np.concatenate([np.argpartition(-(queries[at:at + QUERIES_AT_ONCE] @ sample.T), number - 1, axis=1)[:, :number]
                           for at in range(0, len(queries), QUERIES_AT_ONCE)])


def open_leaves(forest: list[Tree], queries: np.ndarray, wanted: np.ndarray) -> Iterator[list[tuple[int, int]]]:
    """For each query, the (tree, leaf) pairs that come first in the queue shared by all trees.

    ``wanted`` has, per query, vector and tree, the leaf of a vector to be found. The query stops once it has them all.
    """
    inner = len(forest[0].offsets)
    for own, *sides in zip(wanted, *(tree.sides(queries).tolist() for tree in forest), strict=True):
        queue = [(0.0, tree, 0) for tree in range(len(forest))]
        heapify(queue)
        found: list[tuple[int, int]] = []
        missing = np.ones(len(own), bool)
        while queue and missing.any():
            beyond, tree, node = heappop(queue)
            while node < inner:
                side = sides[tree][node]
                near = 2 * node + 1 + (side > 0)
                heappush(queue, (max(beyond, abs(side)), tree, 4 * node + 3 - near))
                node = near
            found.append((tree, node - inner))
            missing &= own[:, tree] != node - inner
        yield found


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distinct(rows: DataFrame, most_ids: int) -> DataFrame:
    """Each vector once, with the smallest ids that have it; no search needs more of them."""
    def fewer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["vector"].map(lambda v: (v + 0.0).tobytes())
            ids = batch.sort_values("id").groupby(keys, sort=False)["id"].agg(lambda own: own.drop_duplicates().head(most_ids).tolist())
            first = batch.assign(key=keys).drop_duplicates("key").set_index("key")["vector"]
            yield pd.DataFrame({"vector": first, "ids": ids.reindex(first.index)}).reset_index(drop=True)

    kind = rows.schema["vector"].dataType.simpleString()
    some = rows.mapInPandas(fewer, f"vector {kind}, ids array<long>")
    return some.groupBy("vector").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, most_ids).alias("ids"))


def _rank(neighbours: int):
    """The nearest ids of one part of a leaf, for every query that opened it.

    An id can have several vectors; the nearest of them counts. What scores below the query's ``least`` can't be among its neighbours.
    """
    def rank(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(queries):
            vectors = np.stack(members["vector"]).astype(np.float64)
            owned = members["ids"].explode().astype(np.int64).to_numpy()
            member = np.repeat(np.arange(len(members)), members["ids"].str.len())
            order = owned.argsort(kind="stable")
            owned, member = owned[order], member[order]
            ids, firsts, sizes = np.unique(owned, return_index=True, return_counts=True)
            few = min(neighbours + 1, len(ids))
            for at in range(0, len(queries), QUERIES_AT_ONCE):
                own = queries["query_id"].to_numpy()[at:at + QUERIES_AT_ONCE]
                asked = np.stack(queries["vector"][at:at + QUERIES_AT_ONCE]).astype(np.float64)
                rough = (asked @ vectors.T)[:, member]
                best = np.maximum.reduceat(rough, firsts, axis=1) if len(ids) < len(owned) else rough
                least = np.partition(best, len(ids) - few, axis=1)[:, len(ids) - few]
                enough = np.maximum(best, least[:, None]) - 1e-9
                query, pair = np.nonzero(rough >= (np.repeat(enough, sizes, axis=1) if len(ids) < len(owned) else enough))
                scores = np.einsum("ij,ij->i", asked[query], vectors[member[pair]])
                good = scores >= queries["least"].to_numpy()[at:at + QUERIES_AT_ONCE][query]
                found.append(pd.DataFrame({"query_id": own[query[good]], "vec_id": owned[pair[good]], "score": scores[good]}))
        best = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        best = best.astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        best = best[best["query_id"] != best["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return best.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(neighbours)

    return rank


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 20, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``neighbours`` rows with the largest inner product found for each query row.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` chooses the queries, which are compared with
    all other rows. Returned are ``query_id``, ``rank`` from 1, ``vec_id`` and the exact ``score``. Equal scores
    go to the smaller id. Vectors that are null, all zeros, or hold null or non-finite components take no
    part, nor do those of another length than most. Rows without an id can't be found. A query has fewer
    neighbours only where there are fewer rows. Repeated ids count once.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), is_query.alias("asks"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == length["n"])
    distinct = written(_distinct(rows, neighbours + 1), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x)
    total, longest = distinct.agg(F.count("*"), F.sqrt(F.max(square))).first()
    sample = distinct.orderBy(F.xxhash64("vector")).limit(sample_rows).select("vector", F.col("ids")[0].alias("id")).toPandas()
    points = np.stack(sample["vector"]).astype(np.float64)
    depth = min(DEEPEST, max(1, int(np.log2(max(1, total / LEAF_ROWS)))))
    rng = np.random.default_rng(0)
    forest = [fit_tree(lengthened(points, longest), depth, rng) for _ in range(TREES)]
    known = points[~sample["id"].duplicated()]  # several vectors of one id are one neighbour
    places = np.column_stack([leaves(tree, lengthened(known, longest)) for tree in forest])
    parts = total // (TASK_ROWS * 2**depth) + 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = lengthened(np.stack(batch["vector"]).astype(np.float64), longest)
            for number, tree in enumerate(forest):
                yield batch.assign(tree=number, leaf=leaves(tree, own))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.stack(batch["vector"]).astype(np.float64)
            # One more, as the query may be in the sample itself.
            best = nearest_of(known, own, neighbours + 1)
            opened = list(open_leaves(forest, np.column_stack([own, np.zeros(len(own))]), places[best]))
            scores = np.array([(known[near] @ query).min() for near, query in zip(best, own, strict=True)])
            # Slightly less, as sums differ in their last digits.
            least = scores - 1e-9 * (1 + longest * np.linalg.norm(own, axis=1)) if len(known) > neighbours else np.full(len(own), -np.inf)
            index = np.repeat(np.arange(len(batch)), [len(pairs) for pairs in opened])
            pairs = np.array([pair for pairs in opened for pair in pairs])
            yield batch.assign(least=least).iloc[index].assign(tree=pairs[:, 0], leaf=pairs[:, 1])

    kind = rows.schema["vector"].dataType.simpleString()
    members = distinct.mapInPandas(place, f"vector {kind}, ids array<long>, tree long, leaf long").withColumn(
        "part", F.pmod(F.xxhash64("vector"), F.lit(parts)))
    # Few rows, but each takes long: as a number is given, Spark leaves them in so many tasks.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asking = rows.filter("asks").select(F.col("id").alias("query_id"), "vector").repartition(tasks, "query_id", "vector").distinct()
    queries = asking.mapInPandas(ask, f"query_id long, vector {kind}, least double, tree long, leaf long").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    group = ["tree", "leaf", "part"]
    found = members.groupBy(group).cogroup(queries.groupBy(group)).applyInPandas(_rank(neighbours), result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
