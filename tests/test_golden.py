"""Golden cases: small hand-built documents for each shredding and diagnostic rule."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from semlake.operators import diagnostics, reports
from semlake.sources import definitions
from tests.builders import (T0, b64, container, definitions as defs_df, envelope, literal, ref, report,
                            section)


def _reports(spark, *docs):
    rows = [envelope(100 + i, "Report", d) for i, d in enumerate(docs)]
    return definitions.current_reports(defs_df(spark, rows))


def _models(spark, *docs):
    rows = [envelope(500 + i, "SemanticModel", d) for i, d in enumerate(docs)]
    return definitions.current_models(defs_df(spark, rows))


# ---------------------------------------------------------------- decoding

def test_decode_errors_and_round_trip(spark):
    # Deliberately corrupted payloads, made up for this test.
    rows = [
        envelope(1, "Report", {"sections": []}),
        envelope(2, "Report", {}, raw_payload="not base64!"),
        envelope(3, "Report", {}, raw_payload="/w=="),                # one 0xFF byte: not UTF-8
        envelope(4, "Report", '{"sections": [', raw_payload=None),    # truncated JSON
        envelope(5, "SemanticModel", {"model": {}}, main_path="other.json"),
        envelope(6, "Report", {}, raw_payload=b64('{"a": 1}') + "\n"),  # trailing line break
    ]
    got = {r.item_id: (r.error, r.decoded) for r in definitions.decode_definitions(defs_df(spark, rows)).collect()}
    assert got[1] == (None, '{"sections": []}')
    assert got[2][0] == "not_base64"
    assert got[3][0] == "not_utf8"
    assert got[4][0] == "not_json"
    assert got[5][0] == "missing_part"
    assert got[6][0] == "not_base64"


def test_latest_fetch_wins_ties_to_smallest_payload(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [envelope(7, "Report", {"sections": []}, name="old"),
            envelope(7, "Report", {"sections": [{"name": "b"}]}, name="new-b", fetched_at=later),
            envelope(7, "Report", {"sections": [{"name": "a"}]}, name="new-a", fetched_at=later)]
    cur = definitions.current_definitions(defs_df(spark, rows)).collect()
    payloads = sorted([b64(json.dumps({"sections": [{"name": n}]})) for n in "ab"])
    assert len(cur) == 1 and cur[0].main_payload == payloads[0]


def test_encode_text_has_no_line_breaks(spark):
    text = json.dumps({"name": "x" * 500})
    out = spark.range(1).select(definitions.encode_text(F.lit(text)).alias("p")).first().p
    assert "\n" not in out and out == b64(text)


# ---------------------------------------------------------------- pages

def test_page_types_background_and_alignment(spark):
    both = {"objects": {
        "background": [{"properties": {"image": {"image": {"url": {"expr": {"ResourcePackageItem": {
            "ItemName": "bg.png"}}}}}, "color": {"solid": {"color": literal("'#FFF'")}}}}],
        "outspace": [{"properties": {"color": {"solid": {"color": {"expr": {"ThemeDataColor": {"ColorId": 3}}}}}}}],
        "displayArea": [{"properties": {"verticalAlignment": literal("'Middle'")}}]},
        "visibility": 1}
    doc = report([section("a", width=320, height=240, option=3, config=both),
                  section("b", width=320.0, height=240.0, option=1),
                  section("c", width=816, height=1056), section("d", width=960, height=720)])
    pages = {r.page_id: r for r in reports.report_pages(_reports(spark, doc)).collect()}
    assert [pages[p].type for p in "abcd"] == ["Tooltip", "Custom", "Letter", "4:3"]
    a = pages["a"]
    assert (a.background, a.background_type) == ("'#FFF'", "Custom Color")
    assert (a.wallpaper, a.wallpaper_type) == ("3", "Standard Color")
    assert a.vertical_alignment == "Middle" and a.hidden is True
    assert pages["b"].vertical_alignment == "Top" and pages["b"].page_filter_count == 0
    assert pages["b"].page_width == 320


# ---------------------------------------------------------------- visuals

def test_group_title_and_slicers(spark):
    group = container({"name": "g", "singleVisualGroup": {"isHidden": True}})
    titled = container({"name": "t", "singleVisual": {"visualType": "card", "vcObjects": {
        "title": [{"properties": {"text": literal("'Sales'")}}]}}})
    basic = container({"name": "s1", "singleVisual": {"visualType": "slicer", "objects": {
        "data": [{"properties": {"mode": literal("'Basic'")}}]}}})
    drop = container({"name": "s2", "singleVisual": {"visualType": "slicer", "objects": {
        "data": [{"properties": {"mode": literal("'Dropdown'")}}]}}})
    reps = _reports(spark, report([section("p", [group, titled, basic, drop])]))
    vis = {r.visual_id: r for r in reports.report_visuals(reps).collect()}
    g = vis["g"]
    assert (g.type, g.is_group, g.hidden, g.object_count, g.data_visual) == ("Group", True, True, 0, False)
    assert vis["t"].title == "Sales" and vis["t"].z == 3
    assert vis["s1"].slicer_type == "List" and vis["s2"].slicer_type == "Dropdown"
    assert vis["t"].slicer_type == "N/A"
    assert reports.visual_objects(reps).filter("visual_id = 'g'").count() == 0


def test_field_in_two_slots_gives_two_rows(spark):
    cfg = {"name": "v", "singleVisual": {
        "visualType": "table",
        "projections": {"Values": [{"queryRef": "T.C", "active": True}], "Rows": [{"queryRef": "T.C"}]},
        "prototypeQuery": {"From": [{"Name": "t", "Entity": "T"}], "Select": [
            {"Column": ref("C", source="t")},
            {"HierarchyLevel": {"Level": "Year", "Expression": {"Hierarchy": {
                "Hierarchy": "Dates", "Expression": {"SourceRef": {"Source": "t"}}}}}},
            {"SparklineData": {"Measure": {"Measure": ref("M", source="t")},
                               "Groupings": [{"Column": ref("G", source="t")}]}}]}}}
    rows = reports.visual_objects(_reports(spark, report([section("p", [container(cfg)])]))).collect()
    slots = sorted((r.object_name, r.data_point_location, r.active, r.sparkline) for r in rows)
    assert slots == [("C", "Rows", False, False), ("C", "Values", True, False), ("G", None, False, True),
                     ("M", None, False, True), ("Year", None, False, False)]
    assert {r.table_name for r in rows} == {"T"}


# ---------------------------------------------------------------- filters

def test_filters_do_not_inherit_previous_field(spark):
    flt = [{"name": "f1", "type": "Categorical", "expression": {"Column": ref("City", entity="Geo")}},
           {"name": "f2", "type": "Advanced"},
           {"name": "f3", "type": "TopN", "isHiddenInViewMode": True, "expression": {"HierarchyLevel": {
               "Level": "City", "Expression": {"Hierarchy": {"Hierarchy": "Geo",
                                                             "Expression": {"SourceRef": {"Entity": "Place"}}}}}}},
           "not an object"]
    reps = _reports(spark, report([section("p", filters=flt)], filters=flt))
    for df in (reports.report_filters(reps), reports.page_filters(reps)):
        got = {r.filter_name: r for r in df.collect()}
        assert (got["f1"].object_name, got["f1"].object_type, got["f1"].table_name) == ("City", "Column", "Geo")
        assert (got["f2"].object_name, got["f2"].object_type, got["f2"].table_name) == (None, None, None)
        assert (got["f3"].object_name, got["f3"].object_type, got["f3"].table_name) == \
            ("Geo.City", "Hierarchy", "Place")
        assert got["f3"].hidden is True and got["f1"].locked is False
        assert None in got and got[None].hidden is False


def test_visual_filters_keyed_by_container(spark):
    a = container({"name": "dup", "singleVisual": {"visualType": "card", "vcObjects": {
        "title": [{"properties": {"text": literal("'First'")}}]}}},
        filters=[{"name": "x", "type": "Advanced", "expression": {"Measure": ref("M", entity="T")}}])
    b = container({"name": "dup", "singleVisual": {"visualType": "card", "vcObjects": {
        "title": [{"properties": {"text": literal("'Second'")}}]}}}, filters=[])
    rows = reports.visual_filters(_reports(spark, report([section("p", [a, b])]))).collect()
    assert [(r.visual_id, r.visual_title, r.object_type) for r in rows] == [("dup", "First", "Measure")]


# ---------------------------------------------------------------- bookmarks, interactions, packages

def test_bookmark_rows_per_visual(spark):
    cfg = {"bookmarks": [
        {"name": "b1", "displayName": "View", "explorationState": {"activeSection": "p", "sections": {"p": {
            "visualContainers": {"v1": {"singleVisual": {"display": {"mode": "hidden"}}}, "v2": {}}}}}},
        {"name": "b2", "displayName": "Empty", "explorationState": {"activeSection": "zz"}}]}
    rows = reports.report_bookmarks(_reports(spark, report([section("p")], config=cfg))).collect()
    got = sorted((r.bookmark_id, r.page_name, r.visual_id, r.visual_hidden) for r in rows)
    assert got == [("b1", "Page p", "v1", True), ("b1", "Page p", "v2", False), ("b2", None, None, False)]


def test_interaction_types(spark):
    cfg = {"relationships": [{"source": "a", "target": "b", "type": t} for t in (0, 1, 2, 3, 9)]
           + [{"source": "a", "target": "c", "type": "odd"}]}
    rows = reports.visual_interactions(_reports(spark, report([section("p", config=cfg)]))).collect()
    assert sorted((r.type_id if r.type_id is not None else -1, r.type) for r in rows) == [
        (-1, None), (0, "blank"), (1, "Filter"), (2, "Highlight"), (3, "None"), (9, None)]


def test_summary_and_custom_visuals(spark):
    packages = [{"resourcePackage": {"type": 2, "items": [{"name": "Theme", "path": "t.json"}]}},
                {"resourcePackage": {"type": 1, "items": [{"name": "a.png", "path": "a"}, {"name": "b.png", "path": "b"}]}}]
    vis = container({"name": "v", "singleVisual": {"visualType": "myVisual"}})
    doc = report([section("p", [vis]), section("q")], filters=[{"type": "x"}], custom_visuals=["myVisual", "other"],
                 packages=packages)
    reps = _reports(spark, doc)
    s = reports.report_summary(reps).first()
    assert (s.page_count, s.custom_visual_count, s.theme_count, s.image_count, s.report_filter_count) == \
        (2, 2, 1, 2, 1)
    used = {r.custom_visual_name: r.used_in_report for r in reports.custom_visuals(reps).collect()}
    assert used == {"myVisual": True, "other": False}
    assert reports.report_visuals(reps).first().custom_visual is True


# ---------------------------------------------------------------- model diagnostics

MODEL = {"name": "M", "compatibilityLevel": 1604, "model": {
    "tables": [
        {"name": "A", "columns": [{"name": "a1"}, {"name": "key"}], "measures": [{"name": "Total"}],
         "partitions": [{"name": "A", "mode": "DirectLake", "query": "dbo.A"}]},
        {"name": "B", "columns": [{"name": "key"}], "hierarchies": [{"name": "H", "levels": [{"name": "L"}]}]},
        {"name": "C", "columns": [{"name": "key"}]}],
    "relationships": [{"fromTable": "A", "fromColumn": "key", "toTable": "B", "toColumn": "key"},
                      {"fromTable": "A", "fromColumn": "key", "toTable": "C", "toColumn": "key"},
                      {"fromTable": "B", "fromColumn": "key", "toTable": "A", "toColumn": "key"}],
    "expressions": [{"name": "DatabaseQuery", "expression": 'let db = Sql.Database("host", "id") in db'}],
    "perspectives": [{"name": "P", "tables": [{"name": "A", "columns": [{"name": "a1"}]},
                                               {"name": "B", "columns": [{"name": "key"}]},
                                               {"name": "C", "columns": []}]}],
    "cultures": [{"name": "en-US", "linguisticMetadata": {"content": json.dumps({
        "Language": "en-US", "Entities": {
            "a.total": {"Definition": {"Binding": {"ConceptualEntity": "A", "ConceptualProperty": "Total"}},
                        "Terms": [{"Rev": {"Weight": 0.125, "State": "A"}}, {"rev": {"State": "B"}},
                                  {"half": {"Weight": 0.285, "LastModified": "2026-01-22T19:26:47.4494030Z"}}]},
            "b": {"Definition": {"Binding": {"ConceptualEntity": "B"}}, "Terms": [{"bee": {}}]},
            "ghost": {"Definition": {"Binding": {"ConceptualEntity": "B", "ConceptualProperty": "nope"}},
                      "Terms": [{"boo": {}}]},
            "noterms": {"Definition": {"Binding": {"ConceptualEntity": "B"}}}}})}}]}}


def test_lake_mode_endpoint_and_perspective_keys(spark):
    models = _models(spark, MODEL, {"name": "N", "model": {"tables": []}})
    lake = {r.model_id: r.is_direct_lake for r in diagnostics.lake_mode_models(models).collect()}
    assert lake == {500: True, 501: False}
    ep = diagnostics.model_sql_endpoint(models).collect()
    assert [(r.model_id, r.sql_endpoint, r.database_id) for r in ep] == [(500, "host", "id")]
    warm = sorted((r.table_name, r.column_name) for r in diagnostics.warm_perspective_columns(models).collect())
    assert warm == [("A", "a1"), ("A", "key"), ("B", "key")]


def test_reachability_handles_cycles(spark):
    rows = diagnostics.relationship_reachability(_models(spark, MODEL)).collect()
    got = sorted((r.from_table, r.to_table, r.hops) for r in rows)
    assert got == [("A", "B", 1), ("A", "C", 1), ("B", "A", 1), ("B", "C", 2)]


def test_synonyms_merge_case_and_weights(spark):
    rows = diagnostics.list_synonyms(_models(spark, MODEL)).collect()
    got = {(r.object_name, r.synonym): r for r in rows}
    rev = got[("Total", "rev")]
    assert (rev.object_type, rev.state, rev.weight) == ("Measure", "B", Decimal("0.13"))
    half = got[("Total", "half")]
    assert half.weight == Decimal("0.29") and half.last_modified == dt.datetime(2026, 1, 22, 19, 26, 47, 449403)
    assert got[("B", "bee")].object_type == "Table" and got[("B", "bee")].weight == Decimal("0.00")
    assert got[("nope", "boo")].object_type is None
    assert len(rows) == 4


# ---------------------------------------------------------------- storage and fallback


def test_fallback_labels_and_framing(spark):
    t = T0
    rows = [(1, "A", 1, t), (1, "B", 4, t), (1, "C", 2, t), (1, "D", 9, t), (1, "E", None, t),
            (1, "F", 1, t - dt.timedelta(days=1)), (1, "F", 0, t), (1, " G", 4, t), (2, "X", 0, t)]
    fb = spark.createDataFrame(rows, "model_id long, table_name string, fallback_reason_id int, captured_at timestamp")
    labels = {r.table_name: r.fallback_reason for r in diagnostics.fallback_reasons(fb).collect()}
    assert labels["A"] == "This table is not framed" and labels["D"] is None and labels["E"] is None
    frame = diagnostics.tables_to_frame(fb).collect()
    assert [(r.model_id, r.tables_to_frame, r.table_count) for r in frame] == [(1, " G, A, B", 3)]
