"""Builders for small, hand-made estate rows used by the golden-case tests.

All names, ids and documents built here are made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import json

from pyspark.sql import types as T

DEFINITIONS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("workspace_id", T.LongType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("definition", T.StructType([T.StructField("parts", T.ArrayType(T.StructType([
        T.StructField("path", T.StringType()), T.StructField("payload", T.StringType()),
        T.StructField("payloadType", T.StringType())])))])),
    T.StructField("fetched_at", T.TimestampType()),
])

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def envelope(item_id, item_type, doc, name="Item", workspace_id=1, fetched_at=T0, raw_payload=None,
             main_path=None):
    """One item_definitions row whose main part holds ``doc`` (a dict or raw JSON text)."""
    path = main_path or {"Report": "report.json", "SemanticModel": "model.bim"}[item_type]
    text = doc if isinstance(doc, str) else json.dumps(doc)
    payload = raw_payload if raw_payload is not None else b64(text)
    side = "definition.pbir" if item_type == "Report" else "definition.pbism"
    parts = [(side, b64("{}"), "InlineBase64"), (path, payload, "InlineBase64")]
    return (item_id, workspace_id, name, item_type, (parts,), fetched_at)


def definitions(spark, rows):
    return spark.createDataFrame(rows, DEFINITIONS_SCHEMA)


def literal(value: str) -> dict:
    return {"expr": {"Literal": {"Value": value}}}


def ref(prop, entity=None, source=None):
    src = {"Entity": entity} if entity is not None else {"Source": source}
    return {"Property": prop, "Expression": {"SourceRef": src}}


def report(sections, filters=None, config=None, custom_visuals=None, packages=None):
    doc = {"config": json.dumps(config or {}), "sections": sections, "resourcePackages": packages or []}
    if filters is not None:
        doc["filters"] = json.dumps(filters)
    if custom_visuals is not None:
        doc["publicCustomVisuals"] = custom_visuals
    return doc


def section(name, visuals=(), width=1280, height=720, option=1, config=None, filters=None):
    return {"name": name, "displayName": f"Page {name}", "width": width, "height": height,
            "displayOption": option, "config": json.dumps(config or {}),
            "filters": json.dumps(filters or []), "visualContainers": list(visuals)}


def container(config, filters=None, x=1.0, y=2.0, z=3.7, width=10.0, height=20.0):
    vc = {"x": x, "y": y, "z": z, "width": width, "height": height, "config": json.dumps(config)}
    if filters is not None:
        vc["filters"] = json.dumps(filters)
    return vc
