"""The quality classifier: accuracy on held-out labels, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from semlake.llm.quality import keep_good, quality_scores
from semlake.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    rows = quality_scores(docs, labels).join(labels, "doc_id").filter("held_out").toPandas()
    good, bad = rows[rows.quality == 1].score, rows[rows.quality == 0].score
    assert len(rows) > 100
    assert (rows.predicted == rows.quality).mean() > 0.95
    assert np.mean(good.to_numpy()[:, None] > bad.to_numpy()) > 0.98


def test_odd_rows_and_missing_labels(spark):
    prose, junk = "Some plain words, in a sentence.", "BUY!! | NOW!! |"
    texts = [None, "", " "] + [f"{prose} {i}" if i % 2 else f"{junk} {i}" for i in range(300)] + ["x" * 100_000]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("quality")).filter("doc_id between 3 and 302")
    rows = {r["doc_id"]: r for r in quality_scores(docs, labels).collect()}
    assert len(rows) == len(texts)
    assert rows[0]["score"] == rows[1]["score"] == rows[2]["score"]
    assert all(rows[i]["predicted"] == (i % 2 == 0) for i in range(3, 303))
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in rows.items() if r["predicted"]}
    assert {r["score"] for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0
