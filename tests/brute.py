"""Plain-Python versions of the definition-based queries, for brute-force comparison.

Each function reads the raw parquet rows with pyarrow and walks the JSON
with ``json.loads`` -- an independent derivation of what the Spark jobs
compute. Only meant for the small test tables.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

MAIN = {"Report": "report.json", "SemanticModel": "model.bim"}


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def decode(payload):
    if payload is None:
        return None
    try:
        raw = base64.b64decode(payload, validate=True)
    except (binascii.Error, ValueError):
        return None
    if base64.b64encode(raw).decode("ascii") != payload:
        return None
    try:
        text = raw.decode("utf-8")
        json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return text


def current(tables_dir, item_type):
    """item_id -> (row, decoded json) for decodable current definitions of one type."""
    best = {}
    for r in rows(tables_dir, "item_definitions"):
        if r["item_type"] != item_type:
            continue
        parts = [p for p in r["definition"]["parts"] if p["path"] == MAIN[item_type]]
        payload = parts[0]["payload"] if parts else None
        key = (-r["fetched_at"].timestamp(), payload is None, payload or "")
        if r["item_id"] not in best or key < best[r["item_id"]][0]:
            best[r["item_id"]] = (key, r, payload)
    out = {}
    for item_id, (_, r, payload) in best.items():
        text = decode(payload)
        if text is not None:
            out[item_id] = (r, json.loads(text))
    return out


def g(obj, *path):
    for p in path:
        if isinstance(obj, dict):
            obj = obj.get(p)
        elif isinstance(obj, list) and isinstance(p, int):
            obj = obj[p] if -len(obj) <= p < len(obj) else None
        else:
            return None
        if obj is None:
            return None
    return obj


def loads(text, default=None):
    if not isinstance(text, str):
        return default
    try:
        return json.loads(text)
    except ValueError:
        return default


def strip(s):
    return s[1:-1] if isinstance(s, str) else None


def num(v):
    return v if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def filter_fields(f):
    f = f if isinstance(f, dict) else {}
    name = otype = table = None
    e = g(f, "expression") or {}
    if g(e, "Column", "Property") is not None:
        name, otype, table = g(e, "Column", "Property"), "Column", g(e, "Column", "Expression", "SourceRef", "Entity")
    if g(e, "Measure", "Property") is not None:
        name, otype, table = g(e, "Measure", "Property"), "Measure", g(e, "Measure", "Expression", "SourceRef", "Entity")
    lvl = g(e, "HierarchyLevel")
    if g(lvl, "Level") is not None and g(lvl, "Expression", "Hierarchy", "Hierarchy") is not None:
        name = g(lvl, "Expression", "Hierarchy", "Hierarchy") + "." + g(lvl, "Level")
        otype, table = "Hierarchy", g(lvl, "Expression", "Hierarchy", "Expression", "SourceRef", "Entity")
    hidden = g(f, "isHiddenInViewMode")
    locked = g(f, "isLockedInViewMode")
    return (g(f, "name"), g(f, "type"), name, otype, table, bool(hidden) if hidden is not None else False,
            bool(locked) if locked is not None else False)


def report_filters(d):
    out = []
    for rid, (_, doc) in current(d, "Report").items():
        for f in loads(doc.get("filters"), []) or []:
            out.append((rid, *filter_fields(f)))
    return out


def page_filters(d):
    out = []
    for rid, (_, doc) in current(d, "Report").items():
        for s in doc.get("sections") or []:
            for f in loads(s.get("filters"), []) or []:
                out.append((rid, s.get("name"), s.get("displayName"), *filter_fields(f)))
    return out


def visual_filters(d):
    out = []
    for rid, (_, doc) in current(d, "Report").items():
        for s in doc.get("sections") or []:
            for vc in s.get("visualContainers") or []:
                cfg = loads(vc.get("config"), {}) or {}
                title = strip(g(cfg, "singleVisual", "vcObjects", "title", 0, "properties", "text", "expr",
                                "Literal", "Value"))
                for f in loads(vc.get("filters"), []) or []:
                    out.append((rid, s.get("name"), s.get("displayName"), cfg.get("name"), *filter_fields(f), title))
    return out


def _fill(fill):
    lit = g(fill, "properties", "color", "solid", "color", "expr", "Literal", "Value")
    cid = g(fill, "properties", "color", "solid", "color", "expr", "ThemeDataColor", "ColorId")
    img = g(fill, "properties", "image", "image", "url", "expr", "ResourcePackageItem", "ItemName")
    if lit is not None:
        return lit, "Custom Color"
    if cid is not None:
        return str(cid), "Standard Color"
    if img is not None:
        return img, "Image"
    return None, None


def report_pages(d):
    out = []
    for rid, (_, doc) in current(d, "Report").items():
        for s in doc.get("sections") or []:
            cfg = loads(s.get("config"), {}) or {}
            w, h, opt = num(s.get("width")), num(s.get("height")), num(s.get("displayOption"))
            if opt == 3 and w == 320 and h == 240:
                t = "Tooltip"
            elif w == 816 and h == 1056:
                t = "Letter"
            elif w == 960 and h == 720:
                t = "4:3"
            elif w == 1280 and h == 720:
                t = "16:9"
            else:
                t = "Custom"
            bg = _fill(g(cfg, "objects", "background", 0))
            wp = _fill(g(cfg, "objects", "outspace", 0))
            va = g(cfg, "objects", "displayArea", 0, "properties", "verticalAlignment", "expr", "Literal", "Value")
            out.append((rid, s.get("name"), s.get("displayName"), g(cfg, "visibility") == 1,
                        int(w) if w is not None else None, int(h) if h is not None else None,
                        int(opt) if opt is not None else None, t, bg[0], bg[1], wp[0], wp[1],
                        strip(va) if va is not None else "Top", len(s.get("visualContainers") or []),
                        len(loads(s.get("filters"), []) or [])))
    return out


def report_visuals(d):
    out = []
    for rid, (_, doc) in current(d, "Report").items():
        customs = doc.get("publicCustomVisuals") or []
        for s in doc.get("sections") or []:
            for vc in s.get("visualContainers") or []:
                cfg = loads(vc.get("config"), {}) or {}
                sv = cfg.get("singleVisual")
                vtype = g(sv, "visualType")
                is_group = vtype is None
                vtype = vtype if vtype is not None else "Group"
                hidden = g(sv, "display", "mode") == "hidden"
                if g(cfg, "singleVisualGroup", "isHidden") is not None:
                    hidden = g(cfg, "singleVisualGroup", "isHidden")
                n = len(g(sv, "prototypeQuery", "Select") or [])
                mode = g(sv, "objects", "data", 0, "properties", "mode", "expr", "Literal", "Value")
                slicer = "N/A"
                if vtype == "slicer" and mode == "'Basic'":
                    slicer = "List"
                elif vtype == "slicer" and mode == "'Dropdown'":
                    slicer = "Dropdown"
                z = num(vc.get("z"))
                tab = num(g(cfg, "layouts", 0, "position", "tabOrder"))
                out.append((rid, s.get("name"), cfg.get("name"), s.get("displayName"),
                            strip(g(sv, "vcObjects", "title", 0, "properties", "text", "expr", "Literal", "Value")),
                            vtype, hidden, is_group, num(vc.get("x")), num(vc.get("y")),
                            int(z) if z is not None else None, num(vc.get("width")), num(vc.get("height")),
                            int(tab) if tab is not None else None, vtype in customs, n, n > 0,
                            g(sv, "showAllRoles", 0) == "Values",
                            strip(g(sv, "vcObjects", "general", 0, "properties", "altText", "expr", "Literal",
                                    "Value")), slicer))
    return out


def visual_objects(d):
    out = []
    for rid, (_, doc) in current(d, "Report").items():
        for s in doc.get("sections") or []:
            for vc in s.get("visualContainers") or []:
                cfg = loads(vc.get("config"), {}) or {}
                sv = cfg.get("singleVisual") or {}
                proj = sv.get("projections")
                if proj is None:
                    continue
                froms = {}
                for f in g(sv, "prototypeQuery", "From") or []:
                    froms.setdefault(f.get("Name"), f.get("Entity"))
                fields = []
                for sel in g(sv, "prototypeQuery", "Select") or []:
                    def add(ref, otype, spark_, name=None, src=None):
                        name = g(ref, "Property") if name is None else name
                        src = g(ref, "Expression", "SourceRef", "Source") if src is None else src
                        if name is not None:
                            fields.append((name, froms.get(src), otype, spark_))
                    add(g(sel, "Column"), "Column", False)
                    add(g(sel, "Measure"), "Measure", False)
                    lvl = g(sel, "HierarchyLevel")
                    add(lvl, "Hierarchy", False, name=g(lvl, "Level"),
                        src=g(lvl, "Expression", "Hierarchy", "Expression", "SourceRef", "Source"))
                    add(g(sel, "Aggregation", "Expression", "Column"), "Column", False)
                    add(g(sel, "SparklineData", "Measure", "Measure"), "Measure", True)
                    add(g(sel, "SparklineData", "Measure", "Aggregation", "Expression", "Column"), "Column", True)
                    for grp in g(sel, "SparklineData", "Groupings") or []:
                        add(g(grp, "Column"), "Column", True)
                for name, table, otype, spark_ in fields:
                    ref = f"{table}.{name}" if table is not None else None
                    matches = [(slot, bool(p.get("active")) if p.get("active") is not None else False)
                               for slot, lst in proj.items() for p in lst or [] if ref is not None
                               and p.get("queryRef") == ref]
                    for slot, active in matches or [(None, False)]:
                        out.append((rid, s.get("name"), cfg.get("name"), slot, name, otype, table, active, spark_))
    return out


def visual_interactions(d):
    names = ["blank", "Filter", "Highlight", "None"]
    out = []
    for rid, (_, doc) in current(d, "Report").items():
        for s in doc.get("sections") or []:
            cfg = loads(s.get("config"), {}) or {}
            for r in cfg.get("relationships") or []:
                t = g(r, "type")
                t = t if isinstance(t, int) and not isinstance(t, bool) else None
                out.append((rid, s.get("name"), s.get("displayName"), g(r, "source"), g(r, "target"), t,
                            names[t] if t is not None and 0 <= t <= 3 else None))
    return out


def report_bookmarks(d):
    out = []
    for rid, (_, doc) in current(d, "Report").items():
        cfg = loads(doc.get("config"), {}) or {}
        pages = {}
        for s in doc.get("sections") or []:
            pages.setdefault(s.get("name"), s.get("displayName"))
        for b in cfg.get("bookmarks") or []:
            active = g(b, "explorationState", "activeSection")
            vis = [(vid, g(v, "singleVisual", "display", "mode") == "hidden")
                   for sec in (g(b, "explorationState", "sections") or {}).values()
                   for vid, v in (g(sec, "visualContainers") or {}).items()]
            for vid, hidden in vis or [(None, False)]:
                out.append((rid, b.get("name"), b.get("displayName"), active, pages.get(active), vid, hidden))
    return out


def _model_rows(d):
    return current(d, "SemanticModel").items()


def list_hierarchies(d):
    return [(mid, t.get("name"), h.get("name"), i, lv.get("name"), lv.get("column"))
            for mid, (_, doc) in _model_rows(d) for t in g(doc, "model", "tables") or []
            for h in t.get("hierarchies") or [] for i, lv in enumerate(h.get("levels") or [])]


def list_calculation_items(d):
    return [(mid, t.get("name"), i, it.get("name"), it.get("expression"))
            for mid, (_, doc) in _model_rows(d) for t in g(doc, "model", "tables") or []
            for i, it in enumerate(g(t, "calculationGroup", "calculationItems") or [])]


def list_perspectives(d):
    out = []
    for mid, (_, doc) in _model_rows(d):
        for p in g(doc, "model", "perspectives") or []:
            for t in p.get("tables") or []:
                for key, kind in (("columns", "Column"), ("measures", "Measure"), ("hierarchies", "Hierarchy")):
                    for o in t.get(key) or []:
                        out.append((mid, p.get("name"), t.get("name"), o.get("name"), kind))
    return out


def list_translations(d):
    return [(mid, c.get("name"), tr.get("table"), tr.get("object"), tr.get("caption"))
            for mid, (_, doc) in _model_rows(d) for c in g(doc, "model", "cultures") or []
            for tr in c.get("translations") or []]


def list_expressions(d):
    return [(mid, e.get("name"), e.get("expression"))
            for mid, (_, doc) in _model_rows(d) for e in g(doc, "model", "expressions") or []]


def list_datasources(d):
    return [(mid, s.get("name"), s.get("type"), s.get("connection"))
            for mid, (_, doc) in _model_rows(d) for s in g(doc, "model", "dataSources") or []]


def list_row_security(d):
    return [(mid, r.get("name"), p.get("name"), p.get("filterExpression"))
            for mid, (_, doc) in _model_rows(d) for r in g(doc, "model", "roles") or []
            for p in r.get("tablePermissions") or []]


def list_annotations(d):
    out = []
    for mid, (_, doc) in _model_rows(d):
        for a in g(doc, "model", "annotations") or []:
            out.append((mid, "Model", None, a.get("name"), a.get("value")))
        for t in g(doc, "model", "tables") or []:
            for a in t.get("annotations") or []:
                out.append((mid, "Table", t.get("name"), a.get("name"), a.get("value")))
    return out


def lake_source_tables(d):
    return [(mid, t.get("name"), p.get("name"), p.get("query"))
            for mid, (_, doc) in _model_rows(d) for t in g(doc, "model", "tables") or []
            for p in t.get("partitions") or [] if p.get("mode") == "DirectLake"]


def warm_perspective_columns(d):
    out = set()
    for mid, (_, doc) in _model_rows(d):
        rels = g(doc, "model", "relationships") or []
        for p in g(doc, "model", "perspectives") or []:
            with_cols = {t.get("name") for t in p.get("tables") or [] if t.get("columns")}
            for t in p.get("tables") or []:
                for c in t.get("columns") or []:
                    out.add((mid, p.get("name"), t.get("name"), c.get("name")))
            for r in rels:
                if r.get("fromTable") in with_cols and r.get("toTable") in with_cols:
                    out.add((mid, p.get("name"), r.get("fromTable"), r.get("fromColumn")))
                    out.add((mid, p.get("name"), r.get("toTable"), r.get("toColumn")))
    return list(out)


def relationship_reachability(d):
    out = []
    for mid, (_, doc) in _model_rows(d):
        edges = defaultdict(set)
        for r in g(doc, "model", "relationships") or []:
            if r.get("fromTable") is not None and r.get("toTable") is not None:
                edges[r["fromTable"]].add(r["toTable"])
        for start in list(edges):
            seen, frontier, hops = {start}, {start}, 0
            while frontier:
                hops += 1
                nxt = {b for a in frontier for b in edges.get(a, ())} - seen
                for b in nxt:
                    out.append((mid, start, b, hops))
                seen |= nxt
                frontier = nxt
    return out


def list_synonyms(d):
    out = []
    for mid, (_, doc) in _model_rows(d):
        tables = {t.get("name"): t for t in g(doc, "model", "tables") or []}
        for c in g(doc, "model", "cultures") or []:
            ling = loads(g(c, "linguisticMetadata", "content"), {}) or {}
            for ent in (ling.get("Entities") or {}).values():
                table = g(ent, "Definition", "Binding", "ConceptualEntity")
                prop = g(ent, "Definition", "Binding", "ConceptualProperty")
                if prop is None:
                    obj, otype = table, "Table"
                else:
                    obj, otype = prop, None
                    t = tables.get(table) or {}
                    for key, kind in (("measures", "Measure"), ("columns", "Column"), ("hierarchies", "Hierarchy")):
                        if any(o.get("name") == prop for o in t.get(key) or []):
                            otype = kind
                            break
                merged = {}
                for term_map in ent.get("Terms") or []:
                    for term, props in term_map.items():
                        merged.setdefault(term.lower(), {}).update({k: v for k, v in (props or {}).items()
                                                                    if v is not None})
                for syn, props in merged.items():
                    w = props.get("Weight")
                    weight = Decimal(str(w)).quantize(Decimal("0.01"), ROUND_HALF_UP) if w is not None \
                        else Decimal("0.00")
                    out.append((mid, ling.get("Language"), table, obj, otype, syn, props.get("Type"),
                                props.get("State"), weight, props.get("LastModified")))
    return out


def html_limits(d):
    out = []
    for r in rows(d, "limit_pages"):
        m = re.search(r"(?is)<table\b[^>]*>(.*?)</table>", r["html"])
        if not m:
            continue
        trs = re.findall(r"(?is)<tr\b[^>]*>(.*?)</tr>", m.group(1))
        for i, tr in enumerate(trs[1:]):
            cells = [re.sub(r"<[^>]*>", "", c).strip() for c in re.findall(r"(?is)<td\b[^>]*>(.*?)</td>", tr)]
            for sku in cells[0].split("/"):
                out.append((r["page_id"], i, sku, *[int(x) for x in cells[1:6]]))
    return out


def _bindings(d):
    out = {}
    for r in rows(d, "catalog_items"):
        if r["item_type"] == "Report":
            out[r["item_id"]] = r["model_id"]
    return out


def _model_fields(d, kinds=("Column", "Measure", "Hierarchy")):
    out = defaultdict(set)
    for mid, (_, doc) in _model_rows(d):
        for t in g(doc, "model", "tables") or []:
            if "Column" in kinds:
                out[mid] |= {(t.get("name"), c.get("name"), "Column") for c in t.get("columns") or []}
            if "Measure" in kinds:
                out[mid] |= {(t.get("name"), c.get("name"), "Measure") for c in t.get("measures") or []}
            if "Hierarchy" in kinds:
                out[mid] |= {(t.get("name"), lv.get("name"), "Hierarchy") for h in t.get("hierarchies") or []
                             for lv in h.get("levels") or []}
    return out


def report_field_lineage(d):
    visuals = defaultdict(set)
    for rid, _page, vid, _slot, name, otype, table, _a, _s in visual_objects(d):
        visuals[(rid, table, name, otype)].add(vid)
    binding = _bindings(d)
    fields = _model_fields(d)
    out = []
    for (rid, table, name, otype), vids in visuals.items():
        mid = binding.get(rid)
        exists = None if mid is None or mid not in fields and mid not in dict(_model_rows(d)) else \
            (table, name, otype) in fields.get(mid, set())
        out.append((rid, mid, table, name, otype, len(vids), exists))
    return out


def unused_model_objects(d):
    uses = defaultdict(set)
    binding = _bindings(d)
    for rid, _p, _v, _slot, name, otype, table, _a, _s in visual_objects(d):
        uses[binding.get(rid)].add((table, name, otype))
    for row in report_filters(d):
        uses[binding.get(row[0])].add((row[5], row[3], row[4]))
    for row in page_filters(d):
        uses[binding.get(row[0])].add((row[7], row[5], row[6]))
    for row in visual_filters(d):
        uses[binding.get(row[0])].add((row[8], row[6], row[7]))
    bound = defaultdict(set)
    for rid, mid in binding.items():
        if mid is not None:
            bound[mid].add(rid)
    out = []
    for mid, objs in _model_fields(d, ("Column", "Measure")).items():
        for obj in objs:
            if obj not in uses.get(mid, set()):
                out.append((mid, obj[0], obj[1], obj[2], len(bound.get(mid, ()))))
    return out


def visual_type_usage(d):
    stats = {}
    for row in report_visuals(d):
        rid, vtype, custom = row[0], row[5], row[14]
        count, reports, is_custom = stats.get(vtype, (0, set(), False))
        stats[vtype] = (count + 1, reports | {rid}, is_custom or custom)
    return [(t, c, len(r), cu) for t, (c, r, cu) in stats.items()]


def apply_measure_changes(d):
    """Sequential simulation: requests applied one by one to a mutable set of measure names."""
    models = {}
    for mid, (row, doc) in current(d, "SemanticModel").items():
        tables = {t.get("name") for t in g(doc, "model", "tables") or []}
        names = {m.get("name") for t in g(doc, "model", "tables") or [] for m in t.get("measures") or []}
        models[mid] = (row["workspace_id"], row["display_name"], tables, names)
    reqs = sorted((r for r in rows(d, "change_requests") if r["action"] in ("add_measure", "update_measure")),
                  key=lambda r: (r["requested_at"], r["request_id"]))
    out = []
    for r in reqs:
        cands = [mid for mid, (ws, name, _, _) in models.items()
                 if ws == r["workspace_id"] and name == r["model_name"]]
        if not cands:
            out.append((r["request_id"], r["action"], None, "model_not_found"))
            continue
        mid = min(cands)
        _, _, tables, names = models[mid]
        if r["action"] == "add_measure":
            if r["object_name"] in names:
                outcome = "measure_exists"
            elif r["table_name"] not in tables:
                outcome = "table_not_found"
            else:
                names.add(r["object_name"])
                outcome = "added"
        else:
            outcome = "updated" if r["object_name"] in names else "no_match"
        out.append((r["request_id"], r["action"], mid, outcome))
    return out
