"""Audits against nested loops. All names, times and shapes are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, product

import pytest

from semlake import jobs
from semlake.functions.events import with_latest
from semlake.operators import model_checks, refresh, reports
from tests.builders import T0

STATUS = ("request_id string, model_id long, refresh_type string, table_name string, partition_name string, status string, "
          "first_status_at timestamp, last_status_at timestamp")


def _at(rng: random.Random) -> dt.datetime:
    """One of few moments over several days, so that many are equal."""
    return T0 + dt.timedelta(hours=rng.randrange(120), microseconds=rng.choice([0, 0, 1]))


def test_fallback_after_refresh(spark):
    rng = random.Random(8)
    tables = ["A", " A", None]
    captures = [(rng.choice([1, 1, 1, 2]), rng.choice(tables), rng.choice([0, 1, 4, None, 9]), _at(rng)) for _ in range(300)]
    status = [(f"r{i:03}", rng.choice([1, 2, 3]), rng.choice(["full", "full", "calculate"]), rng.choice(tables), rng.choice([None, None, "p"]),
               rng.choice(["Completed", "Completed", "Failed"]), T0, _at(rng)) for i in range(200)]
    got = refresh.fallback_after_refresh(
        spark.createDataFrame(captures, "model_id long, table_name string, fallback_reason_id int, captured_at timestamp"),
        spark.createDataFrame(status, STATUS), [1, 4]).collect()
    reason = {}
    for model, table, code, at in captures:
        reason[model, table, at] = max(reason.get((model, table, at), -1), -1 if code is None else code)
    want = set()
    for (model, table, at), code in reason.items():
        covering = [(r[7], r[0]) for r in status if r[1] == model and r[2] == "full" and r[4] is None and r[5] == "Completed"
                    and r[7] <= at and (r[3] is None or r[3] == table)]
        last = max((t for t, _ in covering), default=None)
        before = max(((t, c) for (m, b, t), c in reason.items() if last and (m, b) == (model, table) and t < last), default=(None, 0))[1]
        want.add((model, table, at, None if code < 0 else code, code in (1, 4), min((r for t, r in covering if t == last), default=None),
                  last, code not in (1, 4) if before in (1, 4) else None))
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert {row[7] for row in want} == {True, False, None}


def test_latest_fact_keeps_every_row(spark):
    rows = spark.createDataFrame([(1, None), (1, T0), (1, T0), (None, T0)], "k long, at timestamp")
    facts = spark.createDataFrame([(1, (T0, "x")), (None, (T0 - dt.timedelta(days=9), "y"))], "k long, fact struct<t:timestamp,v:string>")
    got = [(r["k"], r["at"], r["found"] and r["found"]["v"]) for r in with_latest(rows, "at", facts, ["k"], "found").collect()]
    assert sorted(got, key=str) == sorted([(1, None, None), (1, T0, "x"), (1, T0, "x"), (None, T0, "y")], key=str)


def test_peak_refresh_load(spark):
    rng = random.Random(9)
    spans = [sorted([_at(rng), _at(rng)]) for _ in range(150)]
    status = [(f"r{i}", rng.randrange(12), "full", None, None, "Completed", *span) for i, span in enumerate(spans)]
    items = [(m, m % 4, "SemanticModel") for m in range(12)] * 2 + [(3, 0, "Report")]
    capacities = {0: "x", 1: "x", 2: "y"}
    got = refresh.peak_refresh_load(spark.createDataFrame(status, STATUS), spark.createDataFrame(items, "item_id long, workspace_id long, item_type string"),
                                    spark.createDataFrame(list(capacities.items()), "workspace_id long, capacity_id string")).collect()
    want = set()
    for capacity in ("x", "y"):
        own = [r for r in status if r[6] < r[7] and capacities.get(r[1] % 4) == capacity]
        running = {r[6]: [o for o in own if o[6] <= r[6] < o[7]] for r in own}
        peak = min(running, key=lambda t: (-len(running[t]), t))
        want.add((capacity, len(own), len(running[peak]), peak, len({o[1] for o in running[peak]})))
    assert set(map(tuple, got)) == want


def test_path_counts(spark):
    rng = random.Random(10)
    for size in [2, 3, 4, 5] * 40:
        edges = Counter((str(rng.randrange(size)), str(rng.randrange(size))) for _ in range(rng.randrange(1, 8)))
        paths, longest = Counter(), dict(edges)
        endless = set()
        for length in range(1, 2 * size + 2):  # a path longer than there are tables passes one twice
            for pair, n in longest.items():
                paths[pair] += n
                if length > size:
                    endless.add(pair)
            step = Counter()
            for (a, b), (c, d) in product(longest, edges):
                if b == c:
                    step[a, d] += longest[a, b] * edges[c, d]
            longest = step
        want = {(*pair, None if pair in endless else n, pair in endless) for pair, n in paths.items() if n > 1 or pair in endless}
        assert set(model_checks.count_paths([(a, b, n) for (a, b), n in edges.items()])) == want
    chain = [(str(i), str(i + 1), 2) for i in range(3000)]
    assert max(n for *_, n, _ in model_checks.count_paths(chain[:100])) == 2**63 - 1
    rows = [(1, "a", "x", "b", None), (1, "a", "x", "b", None), (1, "a", None, "b", None), (1, None, "x", "b", "y"), (2, "a", "x", "b", None)]
    found = model_checks.ambiguous_relationships(spark.createDataFrame(rows, "model_id long, from_table string, from_column string, to_table string, to_column string"))
    assert [tuple(r) for r in found.collect()] == [(1, "a", "b", 2, False)]


def test_misspelt_synonyms(spark):
    rng = random.Random(11)
    words = [("en", "".join(rng.choices("aé😀 ", k=rng.randrange(6)))) for _ in range(150)] + [("fr", "aa"), ("fr", "a"), (None, "aa"), ("en", None)]
    got = {tuple(r) for r in model_checks.misspelt_synonyms(spark.createDataFrame(words, "culture_name string, synonym string")).collect()}
    uses, want = Counter(w for w in words if w[0] and w[1]), set()
    for (culture, a), (other, b) in combinations(sorted(uses), 2):
        one_off = sum(x != y for x, y in zip(a, b)) == 1 if len(a) == len(b) else (
            abs(len(a) - len(b)) == 1 and min(a, b, key=len) in {max(a, b, key=len)[:i] + max(a, b, key=len)[i + 1:] for i in range(7)})
        if culture == other and one_off:
            want.add((culture, a, b, uses[culture, a], uses[culture, b]))
    assert got == want and len(want) > 50


def test_overlapping_visuals(spark, monkeypatch):
    rng = random.Random(12)
    boxes = []
    for page in range(3):
        for place in range(60):
            size = rng.choice([1.0, 10.0, 300.0, 5000.0])
            boxes.append((1, "same id" if page else "page", f"v{place // 2}", rng.random() < 0.1, False, *[rng.choice([0.0, 10.0, 250.5, -40.0, 1e4]) for _ in range(2)],
                          rng.random() * size, rng.choice([0.0, size, 1e6 * (page == 2)]), page, place))
    boxes.append((1, "page", "no place", False, False, None, 1.0, 5.0, 5.0, 0, 99))
    rows = spark.createDataFrame(boxes, "report_id long, page_id string, visual_id string, hidden boolean, is_group boolean, x double, y double, "
                                        "width double, height double, page_ordinal int, visual_ordinal int")
    monkeypatch.setattr(reports, "report_visuals", lambda *_, **__: rows)
    got = sorted((r["page_id"], r["first_position"], r["second_position"], r["first_visual_id"], r["second_visual_id"], round(r["overlap_area"], 3))
                 for r in reports.overlapping_visuals(None).collect())
    want = []
    shown = [b for b in boxes if not b[3] and b[5] is not None and b[7] > 0 and b[8] > 0]
    for a, b in combinations(shown, 2):
        across, down = (min(a[i] + a[i + 2], b[i] + b[i + 2]) - max(a[i], b[i]) for i in (5, 6))
        if a[9] == b[9] and across > 0 and down > 0 and across * down > 0.00001:
            want.append((a[1], a[10], b[10], a[2], b[2], round(across * down, 3)))
    assert len(want) > 100 and [w[:5] for w in sorted(want)] == [g[:5] for g in got]
    assert [w[5] for w in sorted(want)] == pytest.approx([g[5] for g in got])


def test_schema_drift_agrees_with_refreshes(spark, data_root):
    folder = str(data_root / "sf0.001")
    drift = [tuple(r) for r in jobs.lakehouse_schema_drift(spark, folder).collect()]
    rejected = {(r["model_id"], r["table_name"]) for r in jobs.refresh_models(spark, folder).collect() if r["rejected_rows"]}
    assert {row[:2] for row in drift if row[3] == "wrong_type"} == rejected
    declared = {(r["model_id"], r["table_name"], r["column_name"]) for r in jobs.list_columns(spark, folder).collect()}
    cells, rows = Counter(), Counter()
    source = {(r["model_id"], r["partition_name"], r["query"].split("FROM ")[1]): r["table_name"] for r in jobs.list_partitions(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/lakehouse_rows.parquet").collect():
        table = source.get((r["model_id"], r["partition_name"], r["source_table"]))
        if table:
            rows[r["model_id"], table] += 1
            cells.update((r["model_id"], table, c["name"]) for c in r["cells"])
    want = {(*cell, "not_in_model", n) for cell, n in cells.items() if cell not in declared}
    want |= {(*column, "not_in_source", rows[column[:2]]) for column in declared if column not in cells and rows[column[:2]]}
    assert {row for row in drift if row[3] != "wrong_type"} == want


def test_schema_drift_reads_the_rows_once(spark):
    tables = [("T", [("a", "int64"), ("b", "boolean"), ("c", "string")], [("p", "SELECT * FROM dbo.T"), ("q", "SELECT * FROM dbo.T")]),
              ("No rows", [("a", "int64")], [("r", "SELECT * FROM dbo.No_rows")])]
    models = spark.createDataFrame([(1, (((tables,),)))], "model_id long, doc struct<model: struct<tables: array<struct<name: string, "
                                   "columns: array<struct<name: string, dataType: string>>, partitions: array<struct<name: string, query: string>>>>>>")
    rows = [("p", [("a", "1"), ("b", "yes")]), ("p", [("a", "99999999999999999999"), ("b", None)]), ("q", [("a", "x"), ("d", "1")]),
            ("q", []), ("q", [(None, "1"), ("d", None)]), ("elsewhere", [("a", "x")])]
    lakehouse_rows = spark.createDataFrame([(1, "dbo.T", *row) for row in rows], "model_id long, source_table string, partition_name string, "
                                           "cells array<struct<name: string, value: string>>")
    drift = model_checks.lakehouse_schema_drift(models, lakehouse_rows)
    assert sorted(tuple(r) for r in drift.collect()) == [
        (1, "T", "a", "wrong_type", 2), (1, "T", "b", "wrong_type", 1), (1, "T", "c", "not_in_source", 5), (1, "T", "d", "not_in_model", 2)]
    plan = drift._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("LogicalRDD" in line and "cells#" in line for line in plan) == 1


def test_rebind_impact(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {r["request_id"]: tuple(r) for r in jobs.rebind_impact(spark, folder).collect()}
    uses = {}
    for r in jobs._reports(spark, folder).select("report_id").collect():
        uses[r["report_id"]] = set()
    for r in jobs.visual_objects(spark, folder).collect():
        uses[r["report_id"]].add((r["page_id"], r["visual_id"], r["table_name"], r["object_name"], r["object_type"]))
    fields = {r["model_id"]: set() for r in jobs.list_models(spark, folder).collect()}
    for r in reports.model_fields(jobs._models(spark, folder)).collect():
        fields[r["model_id"]].add((r["table_name"], r["object_name"], r["object_type"]))
    rebinds = [r for r in jobs.rebind_reports(spark, folder).collect() if r["outcome"] == "rebound"]
    assert len(got) == len(rebinds) > 10
    for request, report, target, _ in rebinds:
        used = uses.get(report)
        missing = None if used is None or target not in fields else [u for u in used if None in u[2:] or u[2:] not in fields[target]]
        assert got[request] == (request, report, target, None if used is None else len({u[2:] for u in used}),
                                None if missing is None else len({u[2:] for u in missing}), None if missing is None else len({u[:2] for u in missing}))
