"""Stored measures against a plain evaluation, row by row."""

from __future__ import annotations

import base64
import json
import re
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from semlake import jobs
from semlake.operators.measures import evaluate_stored_measures
from semlake.sources.definitions import current_models
from tests.builders import definitions, envelope

FITS = {"int64": r"-?\d+", "double": r"-?\d+(\.\d+)?", "decimal": r"-?\d+(\.\d+)?", "boolean": "true|false",
        "dateTime": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"}


def _days(text: str) -> float:
    since = datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc) - datetime(1899, 12, 30, tzinfo=timezone.utc)
    return since.total_seconds() / 86400


def _aggregate(function: str, kind: str | None, values: list[str | None]):
    """A number, a text, or None where there is no result."""
    present = [v for v in values if v is not None]
    if function == "DISTINCTCOUNT":
        convert = (lambda v: v if v is None or kind not in ("int64", "double", "decimal") else float(v))
        return len({convert(v) for v in values}) or None
    if not present or kind == "boolean" or (kind == "string" and function != "MAX"):
        return None
    if kind == "string":
        return max(present, key=lambda v: v.encode())
    numbers = [_days(v) if kind == "dateTime" else float(v) for v in present]
    return {"SUM": sum(numbers), "AVERAGE": sum(numbers) / len(numbers), "MAX": max(numbers)}[function]


def test_all_given_measures(spark, data_root):
    folder = str(data_root / "sf0.001")
    newest = {}
    for r in spark.read.parquet(f"{folder}/item_definitions.parquet").filter("item_type = 'SemanticModel'").collect():
        payload = next((p["payload"] for p in r["definition"]["parts"] if p["path"] == "model.bim"), None)
        key = (-r["fetched_at"].timestamp(), payload is None, payload or "")
        if r["item_id"] not in newest or key < newest[r["item_id"]]:
            newest[r["item_id"]] = key
    source = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/lakehouse_rows.parquet").collect():
        source[r["model_id"], r["source_table"], r["partition_name"]].append({c["name"]: c["value"] for c in r["cells"]})
    want = []
    for model_id, (_, _, payload) in newest.items():
        try:
            tables = json.loads(base64.b64decode(payload, validate=True).decode())["model"]["tables"]
        except ValueError:
            continue
        rows, kinds = {}, {}
        for t in tables:
            kinds[t["name"]] = {c["name"]: c["dataType"] for c in t["columns"]}
            found = [row for p in t["partitions"] for row in source[model_id, "dbo." + t["name"].replace(" ", "_"), p["name"]]]
            rows[t["name"]] = [row for row in found if all(
                row.get(name) is None or re.fullmatch(FITS.get(kind, r"(?s).*"), row[name]) for name, kind in kinds[t["name"]].items())]
        for t in tables:
            for m in t.get("measures") or []:
                function, table, column = re.search(r"([A-Z]+)\('(.+)'(?:\[(.+)\])?\)", m["expression"].split("RETURN")[0]).groups()
                value = len(rows[table]) or None if function == "COUNTROWS" else _aggregate(
                    function, kinds[table].get(column), [row.get(column) for row in rows[table]])
                divisor = re.search(r"DIVIDE\(x, (\d+)\)", m["expression"])
                if divisor and value is not None:
                    value = None if isinstance(value, str) else value / int(divisor[1])
                want.append((model_id, t["name"], m["name"], value))
    got = jobs.evaluate_model_measures(spark, folder).collect()
    assert len(got) == len(want) > 100
    order = lambda r: (r[0], r[1], r[2], str(type(r[3])), r[3] or 0)
    plain = []
    for r in got:
        assert (r["reason"] is None) == (r["value"] is not None or r["text_value"] is not None)
        text = r["text_value"]
        is_date = text is not None and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\+00:00|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text)
        plain.append((*r[:3], _days(text[:19].replace(" ", "T") + "Z") if is_date else text if text is not None else r["value"]))
    for a, b in zip(sorted(plain, key=order), sorted(want, key=order), strict=True):
        assert a[:3] == b[:3] and (a[3] == pytest.approx(b[3], rel=1e-9) if isinstance(b[3], float) else a[3] == b[3])


def test_formulas(spark):
    formulas = {
        "SUM('My ''odd'' [T]'[a]]b])": 6.0, "sum ( 'My ''odd'' [T]'[a]]b] ) / 2 - -1.5 * (2 + 1)": 7.5,
        "VAR total = SUM('My ''odd'' [T]'[a]]b]) VAR n = COUNTROWS(Plain) RETURN DIVIDE(Total, n - 2, 9)": 9.0,
        "DIVIDE(1, COUNTROWS(Plain) - 2)": "division by zero", "MIN(Plain[day])": "2026-01-02 00:00:00",
        "MIN(Plain[day]) + 0": 46024.0, "COUNT(Plain[late])": "no values in 'Plain'[late]", "SUM(Plain[late])": "no values in 'Plain'[late]",
        "COUNTROWS(Empty)": "no rows in Empty", "SUM(Plain[none])": "'Plain'[none] isn't in the model", "CALCULATE(SUM(Plain[late]), 1)": "'CALCULATE' isn't known",
        "DISTINCTCOUNT(Plain[late])": 1.0, "SUM(Plain[day]": "can't read '[day]'", "1 +": "'the end' isn't known", '"text"': "can't read '\"text\"'", None: "no expression",
    }
    table = lambda name, columns, **more: {"name": name, "columns": [{"name": c, "dataType": t} for c, t in columns.items()],
                                           "partitions": [{"name": "p", "query": f"SELECT * FROM dbo.{name.replace(' ', '_')}"}], **more}
    doc = {"name": "m", "model": {"tables": [
        table("My 'odd' [T]", {"a]b": "int64"}, measures=[{"name": str(i), "expression": f} for i, f in enumerate(formulas)]),
        table("Plain", {"day": "dateTime", "late": "double"}), table("Empty", {"x": "string"})]}}
    rows = [(7, "dbo.My_'odd'_[T]", "p", [("a]b", v)]) for v in ("1", "2", "3", None)] + [
        (7, "dbo.Plain", "p", [("day", "2026-01-02T00:00:00Z")])] * 2 + [(7, "dbo.Plain", "p", [("day", "n/a")]), (8, "dbo.Plain", "p", [("day", None)])]
    rows = spark.createDataFrame(rows, "model_id long, source_table string, partition_name string, cells array<struct<name:string,value:string>>")
    models = current_models(definitions(spark, [envelope(7, "SemanticModel", doc)]))
    got = {r["measure_name"]: next(v for v in (r["value"], r["text_value"], r["reason"]) if v is not None)
           for r in evaluate_stored_measures(models, rows).collect()}
    assert [got[str(i)] for i in range(len(formulas))] == list(formulas.values())
    assert evaluate_stored_measures(models.limit(0), rows).count() == 0
