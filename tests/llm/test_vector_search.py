"""Nearest neighbours: exact on small tables, and with high recall through the trees."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from semlake.llm.vector_search import fit_tree, leaves, lengthened, nearest, nearest_of, open_leaves

SCHEMA = "vec_id long, embedding array<float>, query_id string"


def brute_force(rows: list[tuple], step: int, neighbours: int = 20) -> dict[int, list[int]]:
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], np.float32).astype(np.float64)
    result = {}
    for i in np.flatnonzero(ids % step == 0):
        scores = (vectors * vectors[i]).sum(1)
        order = [j for j in np.lexsort((ids, -scores.round(12))) if ids[j] != ids[i]]
        result[int(ids[i])] = [int(ids[j]) for j in order[:neighbours]]
    return result


def found(frame) -> dict[int, list[int]]:
    result: dict[int, list[int]] = {}
    for row in sorted(frame.collect(), key=lambda r: (r["query_id"], r["rank"])):
        result.setdefault(row["query_id"], []).append(row["vec_id"])
        assert row["rank"] == len(result[row["query_id"]])
    return result


def test_small_tables_are_exact_and_odd_vectors_left_out(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist(), "clash") for i in range(60)]
    rows += [(i, rows[3][1], "clash") for i in range(60, 200)]  # copies tie; the smaller ids come first
    odd = [(200, None, ""), (220, [0.0] * 8, ""), (240, [float("nan")] * 8, ""), (260, [None] + [1.0] * 7, ""),
           (280, [float("inf")] * 8, ""), (300, [1.0], ""), (320, [], ""), (None, rows[0][1], "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    assert found(nearest(table, F.col("vec_id") % 20 == 0)) == brute_force(rows, 20)
    assert found(nearest(table.unionAll(table), F.col("vec_id") % 20 == 0)) == brute_force(rows, 20)
    repeated = spark.createDataFrame(rows + [rows[3]] * 30 + [rows[60]] * 30, SCHEMA)
    assert found(nearest(repeated, F.col("vec_id") % 20 == 0)) == brute_force(rows, 20)
    assert {len(v) for v in found(nearest(table.filter("vec_id < 5"), F.col("vec_id") % 20 == 0)).values()} == {4}
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_recall_over_vectors_without_structure(spark):
    """Directions drawn at random are the hardest case, as no split separates them."""
    points = np.random.default_rng(2).normal(size=(6000, 64))
    rows = [(i, p.astype(np.float32).tolist(), "") for i, p in enumerate(points / np.linalg.norm(points, axis=1)[:, None])]
    got = found(nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0))
    want = brute_force(rows, 100)
    assert all(len(own) == 20 for own in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9


def test_an_id_with_many_vectors_is_one_neighbour(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist(), "") for i in range(1, 60)]
    near = [(99, (np.ones(8) * (5 + i)).astype(np.float32).tolist(), "") for i in range(40)]
    query = (0, [1.0] * 8, "")
    got = found(nearest(spark.createDataFrame([query, *rows, *near], SCHEMA), F.col("vec_id") == 0))
    assert got == {0: [99, *brute_force([query, *rows], 100)[0][:19]]}


def test_clusters_keep_most_leaves_closed():
    """Also where vectors differ in length."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(150, 16)) * 3
    points = (centres[:, None] + rng.normal(size=(150, 60, 16)) * 0.1).reshape(-1, 16)
    longest = np.linalg.norm(points, axis=1).max()
    placed = lengthened(points, longest)
    assert np.allclose((placed**2).sum(1), longest**2)
    forest = [fit_tree(placed, 6, rng) for _ in range(2)]
    where = np.column_stack([leaves(tree, placed) for tree in forest])
    asked = points[::300]
    shares = []
    wanted = where[nearest_of(points, asked, 20)]
    for query, pairs in zip(asked, open_leaves(forest, np.column_stack([asked, np.zeros(len(asked))]), wanted), strict=True):
        seen = np.any([where[:, tree] == leaf for tree, leaf in pairs], axis=0)
        assert seen[np.argsort(-(points @ query))[:20]].all()
        shares.append(seen.mean())
    assert np.mean(shares) < 0.25
