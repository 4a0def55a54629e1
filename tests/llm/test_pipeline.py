"""All stages in a row, over documents with copies, repeated rows, missing values and clashing columns. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from semlake.llm.byte_bpe import token_digests
from semlake.llm.queries import rank_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, component long, size int"


def test_from_documents_to_tokens(spark, scratch_dir):
    rng = random.Random(15)
    words = [f"{a}{b}" for a in "the a of and light river stone green".split() for b in ("", "s", "ing", "ed")]
    prose = lambda n: " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(n))
    good = [(i, prose(rng.randint(5, 30))) for i in range(150)]
    bad = [(i, " ".join(rng.choices(["$$", "###", "||", "x9", "&&&"], k=60))) for i in range(200, 320)]
    shared = prose(8)  # a passage of over 200 bytes in two documents
    passage = [(400 + i, f"{prose(12)}\n{shared}\n{prose(12)}") for i in range(2)]
    copies = [(500, good[0][1]), (501, good[0][1]), good[1], (None, good[2][1]), (None, good[2][1])]
    odd = [(600, None), (601, ""), (602, prose(3000))]
    rows = [(i, text, None, rng.choice(["web", "books", None]), None, "clash", 1, 2) for i, text in good + bad + passage + copies + odd]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i, _ in good + bad] + [(None, 1, 0), (0, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    docs, found = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, scratch_dir)
        path = f"{scratch_dir}/{name.replace(' ', '_')}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        found[name] = docs.collect()
        assert name == "token ids" or docs.columns == before.columns
    texts = {name: [r["text"] for r in rows_] for name, rows_ in found.items() if name != "token ids"}
    ids = {r["doc_id"] for r in found["quality classifier"]}
    assert len([i for i, _ in good if i in ids]) >= 145 and len([i for i, _ in bad if i in ids]) <= 5
    # One row of each group of copies is left, whatever its id, and keeps its text.
    for text in (good[0][1], good[1][1], good[2][1]):
        assert texts["near-duplicates"].count(text) == texts["repeated passages"].count(text) == 1
    assert not any(shared in (text or "") for text in texts["repeated passages"])
    # The last stage packs the ids that encoding gives.
    mixed = spark.read.parquet(f"{scratch_dir}/source_mixture")
    expected = sorted(r["n_tokens"] for r in token_digests(mixed, rank_file()).collect())
    assert sorted(len(r["token_ids"]) // 4 for r in found["token ids"]) == expected
