"""Report shredding: turn nested report documents into flat tables.

Input is the decoded current reports (``sources.definitions.current_reports``:
report_id, report_name, workspace_id, doc). A report holds sections (pages);
a page holds visual containers. ``config`` and ``filters`` at every level
are JSON documents encoded as strings and are parsed once at the level that
needs them.

Everything here is narrow: explode/posexplode, ``from_json`` and array
lambdas inside one row. Lookups that stay within a report (a bookmark's
active page name, whether a custom visual is used, a field's source alias)
are array lookups in the same row, not joins, so no job here shuffles the
documents. Only the cross-report rollups at the bottom aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semlake.functions.json import parse_json
from semlake.functions import schemas
from semlake.functions.expressions import coalesce_false, filter_columns, filter_field, size0, strip_outer

_FILTER_LIST = "array<string>"

# Names of page interaction types 0, 1, 2 and 3.
INTERACTION_TYPES = ["blank", "Filter", "Highlight", "None"]


def _filter_list(text: Column) -> Column:
    """Parse a filters string into a list of raw element texts (a bad element stays a row)."""
    return parse_json(text, _FILTER_LIST)


def pages(reports: DataFrame) -> DataFrame:
    """One row per section: report columns, page_ordinal, s (section), cfg (parsed page config)."""
    return (reports
            .select("report_id", "report_name", F.col("doc.publicCustomVisuals").alias("custom_visuals"),
                    F.posexplode("doc.sections").alias("page_ordinal", "s"))
            .withColumn("cfg", parse_json("s.config", schemas.PAGE_CONFIG)))


def visuals(reports: DataFrame) -> DataFrame:
    """One row per visual container: page columns plus vc (container) and vcfg (parsed config)."""
    return (pages(reports)
            .select("report_id", "custom_visuals", "page_ordinal", F.col("s.name").alias("page_id"),
                    F.col("s.displayName").alias("page_name"),
                    F.posexplode("s.visualContainers").alias("visual_ordinal", "vc"))
            .withColumn("vcfg", parse_json("vc.config", schemas.VISUAL_CONFIG)))


def report_summary(reports: DataFrame) -> DataFrame:
    """Per report: page, custom visual, theme, image and report-filter counts (never NULL)."""
    def package_items(kind: int) -> Column:
        return F.aggregate(
            F.filter(F.coalesce(F.col("doc.resourcePackages"), F.array()),
                     lambda p: p.getField("resourcePackage").getField("type") == kind),
            F.lit(0), lambda acc, p: acc + size0(p.getField("resourcePackage").getField("items")))

    return reports.select(
        "report_id", "report_name",
        size0(F.col("doc.sections")).alias("page_count"),
        size0(F.col("doc.publicCustomVisuals")).alias("custom_visual_count"),
        package_items(2).alias("theme_count"),
        package_items(1).alias("image_count"),
        size0(_filter_list(F.col("doc.filters"))).alias("report_filter_count"),
    )


def _fill(fill: Column) -> tuple[Column, Column]:
    """Value and kind of a page background/wallpaper fill (literal > theme colour > image)."""
    props = fill.getField("properties")
    expr = props.getField("color").getField("solid").getField("color").getField("expr")
    literal = expr.getField("Literal").getField("Value")
    color_id = expr.getField("ThemeDataColor").getField("ColorId")
    image = (props.getField("image").getField("image").getField("url").getField("expr")
             .getField("ResourcePackageItem").getField("ItemName"))
    value = F.coalesce(literal, color_id, image)
    kind = (F.when(literal.isNotNull(), F.lit("Custom Color"))
            .when(color_id.isNotNull(), F.lit("Standard Color"))
            .when(image.isNotNull(), F.lit("Image")))
    return value, kind


def report_pages(reports: DataFrame) -> DataFrame:
    """Per page: size, type, visibility, background, wallpaper, alignment, visual and filter counts."""
    w, h, opt = F.col("s.width"), F.col("s.height"), F.col("s.displayOption")
    page_type = (F.when((opt == 3) & (w == 320) & (h == 240), F.lit("Tooltip"))
                 .when((w == 816) & (h == 1056), F.lit("Letter"))
                 .when((w == 960) & (h == 720), F.lit("4:3"))
                 .when((w == 1280) & (h == 720), F.lit("16:9"))
                 .otherwise(F.lit("Custom")))
    bg, bg_kind = _fill(F.get(F.col("cfg.objects.background"), 0))
    wp, wp_kind = _fill(F.get(F.col("cfg.objects.outspace"), 0))
    align = F.get(F.col("cfg.objects.displayArea"), 0) \
        .getField("properties").getField("verticalAlignment").getField("expr") \
        .getField("Literal").getField("Value")
    return pages(reports).select(
        "report_id",
        F.col("s.name").alias("page_id"),
        F.col("s.displayName").alias("page_name"),
        coalesce_false(F.col("cfg.visibility") == 1).alias("hidden"),
        w.try_cast("int").alias("page_width"),
        h.try_cast("int").alias("page_height"),
        opt.try_cast("int").alias("display_option"),
        page_type.alias("type"),
        bg.alias("background"), bg_kind.alias("background_type"),
        wp.alias("wallpaper"), wp_kind.alias("wallpaper_type"),
        F.coalesce(strip_outer(align), F.lit("Top")).alias("vertical_alignment"),
        size0(F.col("s.visualContainers")).alias("visual_count"),
        size0(_filter_list(F.col("s.filters"))).alias("page_filter_count"),
    )


def _visual_type() -> Column:
    return F.coalesce(F.col("vcfg.singleVisual.visualType"), F.lit("Group"))


def _visual_title() -> Column:
    lit = F.get(F.col("vcfg.singleVisual.vcObjects.title"), 0) \
        .getField("properties").getField("text").getField("expr").getField("Literal").getField("Value")
    return strip_outer(lit)


def report_visuals(reports: DataFrame, ordinals: bool = False) -> DataFrame:
    """Per visual container: type, title, position, flags, field count, alt text, slicer type.

    With ``ordinals`` also the places of the page in the report and of the container in the page, from 0.
    """
    sv = F.col("vcfg.singleVisual")
    vtype = _visual_type()
    hidden = F.coalesce(F.col("vcfg.singleVisualGroup.isHidden"),
                        coalesce_false(sv.getField("display").getField("mode") == "hidden"))
    alt = F.get(sv.getField("vcObjects").getField("general"), 0) \
        .getField("properties").getField("altText").getField("expr").getField("Literal").getField("Value")
    object_count = size0(sv.getField("prototypeQuery").getField("Select"))
    mode = F.get(sv.getField("objects").getField("data"), 0) \
        .getField("properties").getField("mode").getField("expr").getField("Literal").getField("Value")
    slicer = (F.when((vtype == "slicer") & (mode == "'Basic'"), F.lit("List"))
              .when((vtype == "slicer") & (mode == "'Dropdown'"), F.lit("Dropdown"))
              .otherwise(F.lit("N/A")))
    return visuals(reports).select(
        "report_id", "page_id",
        F.col("vcfg.name").alias("visual_id"),
        "page_name",
        _visual_title().alias("title"),
        vtype.alias("type"),
        hidden.alias("hidden"),
        F.col("vcfg.singleVisual.visualType").isNull().alias("is_group"),
        F.col("vc.x").alias("x"), F.col("vc.y").alias("y"),
        F.col("vc.z").try_cast("int").alias("z"),
        F.col("vc.width").alias("width"), F.col("vc.height").alias("height"),
        F.get(F.col("vcfg.layouts"), 0).getField("position").getField("tabOrder").try_cast("int")
        .alias("tab_order"),
        coalesce_false(F.array_contains(F.coalesce(F.col("custom_visuals"), F.array().cast("array<string>")),
                                        vtype)).alias("custom_visual"),
        object_count.alias("object_count"),
        (object_count > 0).alias("data_visual"),
        coalesce_false(F.get(sv.getField("showAllRoles"), 0) == "Values").alias("show_items_with_no_data"),
        strip_outer(alt).alias("alt_text"),
        slicer.alias("slicer_type"),
        *(["page_ordinal", "visual_ordinal"] if ordinals else []),
    )


def overlapping_visuals(reports: DataFrame, smallest_area: float = 0.00001) -> DataFrame:
    """Pairs of visible visuals of a page that share more than ``smallest_area``.

    Visuals meet through grids. A visual lies in at most four cells of the grid whose cells are as large as it is; a smaller one
    looks for it in that grid. So visuals that are far apart never meet, whatever their sizes.
    """
    x, y, width, height = (F.col(name).cast("double") for name in ("x", "y", "width", "height"))
    boxes = (report_visuals(reports, ordinals=True).filter(~F.col("hidden") & ~F.col("is_group") & (width > 0) & (height > 0))
             .select("report_id", "page_ordinal", "page_id", "visual_id", F.col("visual_ordinal").alias("position"), x.alias("left"),
                     y.alias("top"), (x + width).alias("right"), (y + height).alias("bottom"),
                     F.ceil(F.log2(F.greatest(width, height))).cast("int").alias("level"))
             .filter("left IS NOT NULL AND top IS NOT NULL"))
    page = ["report_id", "page_ordinal"]

    def cells(level: Column) -> Column:
        side = F.pow(F.lit(2.0), level)
        steps = lambda low, high: F.sequence(F.floor(F.col(low) / side), F.floor(F.col(high) / side))
        return F.flatten(F.transform(steps("left", "right"), lambda i: F.transform(
            steps("top", "bottom"), lambda j: F.struct(level.alias("grid"), i.alias("column"), j.alias("row")))))

    large = boxes.withColumn("cell", F.explode(cells(F.col("level"))))
    levels = boxes.groupBy(page).agg(F.collect_set("level").alias("levels"))
    small = boxes.join(levels, page).withColumn("cell", F.explode(F.flatten(F.transform(
        F.filter("levels", lambda level: level >= F.col("level")), cells))))
    a, b = (side.select(*page, "cell", F.struct("position", "visual_id", "left", "top", "right", "bottom", "level").alias(name))
            for side, name in ((small, "a"), (large.select(*boxes.columns, "cell"), "b")))
    pairs = a.join(b, [*page, "cell"]).filter("a.level < b.level OR (a.level = b.level AND a.position < b.position)")
    across = F.least("a.right", "b.right") - F.greatest("a.left", "b.left")
    down = F.least("a.bottom", "b.bottom") - F.greatest("a.top", "b.top")
    names = boxes.select(*page, "page_id").distinct()
    found = (pairs.filter((across > 0) & (down > 0)).withColumn("overlap_area", across * down).filter(F.col("overlap_area") > smallest_area)
             .select(*page, F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second"), "overlap_area").distinct())
    return found.join(names, page).select(
        "report_id", "page_id", F.col("first.position").alias("first_position"), F.col("second.position").alias("second_position"),
        F.col("first.visual_id").alias("first_visual_id"), F.col("second.visual_id").alias("second_visual_id"), "overlap_area")


def report_filters(reports: DataFrame) -> DataFrame:
    """Report-level filters; a malformed element keeps its row with NULL fields."""
    return (reports.select("report_id", F.explode(_filter_list(F.col("doc.filters"))).alias("f"))
            .select("report_id", parse_json("f", schemas.FILTER).alias("f"))
            .select("report_id", *filter_columns(F.col("f"))))


def page_filters(reports: DataFrame) -> DataFrame:
    """Page-level filters of every page."""
    return (pages(reports)
            .select("report_id", F.col("s.name").alias("page_id"), F.col("s.displayName").alias("page_name"),
                    F.explode(_filter_list(F.col("s.filters"))).alias("f"))
            .select("report_id", "page_id", "page_name", parse_json("f", schemas.FILTER).alias("f"))
            .select("report_id", "page_id", "page_name", *filter_columns(F.col("f"))))


def visual_filters(reports: DataFrame) -> DataFrame:
    """Visual-level filters with the title of the same container."""
    return (visuals(reports)
            .select("report_id", "page_id", "page_name", F.col("vcfg.name").alias("visual_id"),
                    _visual_title().alias("visual_title"),
                    F.explode(_filter_list(F.col("vc.filters"))).alias("f"))
            .select("report_id", "page_id", "page_name", "visual_id", "visual_title",
                    parse_json("f", schemas.FILTER).alias("f"))
            .select("report_id", "page_id", "page_name", "visual_id", *filter_columns(F.col("f")),
                    "visual_title"))


_FIELD = "struct<object_name: string, source: string, object_type: string, sparkline: boolean>"


def _select_fields(sel: Column) -> Column:
    """The fields one ``prototypeQuery.Select`` entry yields: array<struct<name, source, type, sparkline>>."""

    def field(ref: Column, otype: str, sparkline: bool, name: Column | None = None,
              source: Column | None = None) -> Column:
        name = ref.getField("Property") if name is None else name
        source = ref.getField("Expression").getField("SourceRef").getField("Source") if source is None else source
        one = F.struct(name.alias("object_name"), source.alias("source"), F.lit(otype).alias("object_type"),
                       F.lit(sparkline).alias("sparkline"))
        return F.when(name.isNotNull(), F.array(one)).otherwise(F.array().cast(f"array<{_FIELD}>"))

    lvl = sel.getField("HierarchyLevel")
    spark_m = sel.getField("SparklineData").getField("Measure")
    groupings = F.coalesce(sel.getField("SparklineData").getField("Groupings"), F.array())
    grouping_fields = F.flatten(F.transform(groupings, lambda g: field(g.getField("Column"), "Column", True)))
    return F.concat(
        field(sel.getField("Column"), "Column", False),
        field(sel.getField("Measure"), "Measure", False),
        field(lvl, "Hierarchy", False, name=lvl.getField("Level"),
              source=lvl.getField("Expression").getField("Hierarchy").getField("Expression")
              .getField("SourceRef").getField("Source")),
        field(sel.getField("Aggregation").getField("Expression").getField("Column"), "Column", False),
        field(spark_m.getField("Measure"), "Measure", True),
        field(spark_m.getField("Aggregation").getField("Expression").getField("Column"), "Column", True),
        grouping_fields,
    )


_USE = "struct<object_name: string, object_type: string, table_name: string>"


def visual_fields(cfg: Column) -> Column:
    """Model fields a parsed visual config selects: array<struct<object_name, object_type, table_name, sparkline>>.

    The table is the Entity of the ``From`` entry whose Name is the field's source alias.
    """
    sv = cfg.getField("singleVisual")
    from_ = sv.getField("prototypeQuery").getField("From")
    fields = F.flatten(F.transform(F.coalesce(sv.getField("prototypeQuery").getField("Select"), F.array()),
                                   _select_fields))
    return F.transform(fields, lambda fl: F.struct(
        fl.getField("object_name").alias("object_name"), fl.getField("object_type").alias("object_type"),
        F.get(F.filter(from_, lambda f: f.getField("Name") == fl.getField("source")), 0)
        .getField("Entity").alias("table_name"),
        fl.getField("sparkline").alias("sparkline")))


def visual_objects(reports: DataFrame) -> DataFrame:
    """Model fields each visual uses, one row per matching projection slot."""
    sv = F.col("vcfg.singleVisual")
    slots = F.flatten(F.transform(
        F.filter(F.map_entries(sv.getField("projections")), lambda e: e.getField("value").isNotNull()),
        lambda e: F.transform(e.getField("value"), lambda p: F.struct(
            e.getField("key").alias("slot"), p.getField("queryRef").alias("query_ref"),
            coalesce_false(p.getField("active")).alias("active")))))
    base = (visuals(reports)
            .filter(sv.getField("projections").isNotNull())
            .select("report_id", "page_id", F.col("vcfg.name").alias("visual_id"), slots.alias("slots"),
                    F.explode(visual_fields(F.col("vcfg"))).alias("fld")))
    ref = F.concat(F.col("fld.table_name"), F.lit("."), F.col("fld.object_name"))
    return (base
            .select("*", F.explode_outer(F.filter("slots", lambda s: s.getField("query_ref") == ref)).alias("slot"))
            .select("report_id", "page_id", "visual_id",
                    F.col("slot.slot").alias("data_point_location"),
                    F.col("fld.object_name").alias("object_name"),
                    F.col("fld.object_type").alias("object_type"),
                    F.col("fld.table_name").alias("table_name"),
                    coalesce_false(F.col("slot.active")).alias("active"),
                    F.col("fld.sparkline").alias("sparkline")))


def _filter_uses(text: Column) -> Column:
    """Fields bound by the filters in a filters string: array<struct<object_name, object_type, table_name>>."""
    return F.coalesce(F.transform(_filter_list(text), lambda f: filter_field(parse_json(f, schemas.FILTER))),
                      F.array().cast(f"array<{_USE}>"))


def field_uses(reports: DataFrame) -> DataFrame:
    """Every model field a report uses in a visual (with projections) or a report, page or visual filter.

    One pass over the parsed reports: each page row collects the uses of its
    filters and of every visual container on it (configs parsed once per
    container inside the row); report filters ride on the first page.
    Columns: report_id, object_name, object_type, table_name.
    """
    empty = F.array().cast(f"array<{_USE}>")
    containers = F.transform(F.coalesce(F.col("s.visualContainers"), F.array()), lambda vc: F.struct(
        parse_json(vc.getField("config"), schemas.VISUAL_CONFIG).alias("cfg"), vc.getField("filters").alias("f")))
    per_visual = F.flatten(F.transform(containers, lambda c: F.concat(
        F.when(c.getField("cfg").getField("singleVisual").getField("projections").isNotNull(),
               F.transform(visual_fields(c.getField("cfg")), lambda u: F.struct(
                   u.getField("object_name").alias("object_name"), u.getField("object_type").alias("object_type"),
                   u.getField("table_name").alias("table_name")))).otherwise(empty),
        _filter_uses(c.getField("f")))))
    first = F.col("page_ordinal").isNull() | (F.col("page_ordinal") == 0)
    uses = F.concat(F.when(first, _filter_uses(F.col("report_filters"))).otherwise(empty),
                    F.when(F.col("s").isNotNull(), _filter_uses(F.col("s.filters"))).otherwise(empty),
                    per_visual)
    return (reports.select("report_id", F.col("doc.filters").alias("report_filters"),
                           F.posexplode_outer("doc.sections").alias("page_ordinal", "s"))
            .select("report_id", F.explode(uses).alias("u"))
            .select("report_id", "u.object_name", "u.object_type", "u.table_name"))


def visual_interactions(reports: DataFrame) -> DataFrame:
    """Page interactions; unknown or missing type ids give a NULL type name."""
    names = F.array(*[F.lit(n) for n in INTERACTION_TYPES])
    return (pages(reports)
            .select("report_id", F.col("s.name").alias("page_id"), F.col("s.displayName").alias("page_name"),
                    F.explode("cfg.relationships").alias("r"))
            .select("report_id", "page_id", "page_name", parse_json("r", schemas.INTERACTION).alias("r"))
            .select("report_id", "page_id", "page_name",
                    F.col("r.source").alias("source_visual_id"),
                    F.col("r.target").alias("target_visual_id"),
                    F.col("r.type").try_cast("double").try_cast("int").alias("type_id"))
            .withColumn("type", F.when(F.col("type_id").between(0, 3),
                                       F.get(names, F.col("type_id")))))


def report_bookmarks(reports: DataFrame) -> DataFrame:
    """One row per bookmark and visual; a bookmark without visuals gives one row."""
    cfg = parse_json("doc.config", schemas.REPORT_CONFIG)
    visuals_of = F.flatten(F.transform(
        F.map_values(F.coalesce(F.col("b.explorationState.sections"),
                                F.create_map().cast("map<string,struct<visualContainers:map<string,"
                                                    "struct<singleVisual:struct<display:struct<mode:string>>>>>>"))),
        lambda s: F.transform(F.map_entries(F.coalesce(s.getField("visualContainers"), F.create_map().cast(
            "map<string,struct<singleVisual:struct<display:struct<mode:string>>>>"))),
            lambda e: F.struct(e.getField("key").alias("visual_id"),
                               coalesce_false(e.getField("value").getField("singleVisual")
                                              .getField("display").getField("mode") == "hidden")
                               .alias("visual_hidden")))))
    active = F.col("b.explorationState.activeSection")
    page_name = F.get(F.filter(F.col("sections"), lambda s: s.getField("name") == active), 0) \
        .getField("displayName")
    return (reports.select("report_id", F.col("doc.sections").alias("sections"),
                           F.explode(cfg.getField("bookmarks")).alias("b"))
            .select("report_id", F.col("b.name").alias("bookmark_id"),
                    F.col("b.displayName").alias("bookmark_name"),
                    active.alias("page_id"), page_name.alias("page_name"),
                    F.explode_outer(visuals_of).alias("v"))
            .select("report_id", "bookmark_id", "bookmark_name", "page_id", "page_name",
                    F.col("v.visual_id").alias("visual_id"),
                    coalesce_false(F.col("v.visual_hidden")).alias("visual_hidden")))


def custom_visuals(reports: DataFrame) -> DataFrame:
    """Declared custom visuals and whether a visual of the same report uses each."""
    types = F.flatten(F.transform(
        F.coalesce(F.col("doc.sections"), F.array()),
        lambda s: F.transform(F.coalesce(s.getField("visualContainers"), F.array()),
                              lambda vc: F.get_json_object(vc.getField("config"), "$.singleVisual.visualType"))))
    return (reports.select("report_id", types.alias("types"),
                           F.explode("doc.publicCustomVisuals").alias("custom_visual_name"))
            .select("report_id", "custom_visual_name",
                    coalesce_false(F.array_contains("types", F.col("custom_visual_name"))).alias("used_in_report")))


def _package_items(reports: DataFrame, kind: int, prefix: str) -> DataFrame:
    return (reports.select("report_id", F.explode("doc.resourcePackages").alias("p"))
            .filter(F.col("p.resourcePackage.type") == kind)
            .select("report_id", F.explode("p.resourcePackage.items").alias("i"))
            .select("report_id", F.col("i.name").alias(f"{prefix}_name"), F.col("i.path").alias(f"{prefix}_path")))


def report_themes(reports: DataFrame) -> DataFrame:
    """Items of resource packages of type 2."""
    return _package_items(reports, 2, "theme")


def report_images(reports: DataFrame) -> DataFrame:
    """Items of resource packages of type 1."""
    return _package_items(reports, 1, "image")


# ------------------------------------------------------------- cross-report rollups

def visual_type_usage(visual_rows: DataFrame) -> DataFrame:
    """Per visual type: containers, distinct reports, and whether it is a custom visual."""
    return (visual_rows.groupBy("type")
            .agg(F.count(F.lit(1)).alias("visual_count"),
                 F.count_distinct("report_id").alias("report_count"),
                 F.bool_or("custom_visual").alias("custom")))


def model_fields(models: DataFrame, kinds: tuple[str, ...] = ("Column", "Measure", "Hierarchy")) -> DataFrame:
    """Fields a report can bind in each model, from one pass over the model tables.

    Columns: model_id, table_name, object_name, object_type ('Column',
    'Measure', or 'Hierarchy' named by its level), distinct.
    """
    def named(arr, kind):
        return F.transform(F.coalesce(arr, F.array().cast("array<string>")),
                           lambda n: F.struct(n.alias("object_name"), F.lit(kind).alias("object_type")))

    parts = {"Column": named(F.col("t.columns.name"), "Column"),
             "Measure": named(F.col("t.measures.name"), "Measure"),
             "Hierarchy": named(F.flatten(F.transform(F.coalesce(F.col("t.hierarchies"), F.array()),
                                                      lambda h: h.getField("levels").getField("name"))),
                                "Hierarchy")}
    return (models.select("model_id", F.explode("doc.model.tables").alias("t"))
            .select("model_id", F.col("t.name").alias("table_name"),
                    F.explode(F.concat(*[parts[k] for k in kinds])).alias("o"))
            .select("model_id", "table_name", "o.object_name", "o.object_type")
            .distinct())


def report_bindings(items: DataFrame) -> DataFrame:
    """report_id -> bound model_id from the item listing (repeated rows once)."""
    return (items.filter(F.col("item_type") == "Report")
            .groupBy(F.col("item_id").alias("report_id"))
            .agg(F.max("model_id").alias("bound_model_id")))


def report_field_lineage(field_rows: DataFrame, items: DataFrame, models: DataFrame) -> DataFrame:
    """Every field a report's visuals use, checked against the report's bound model."""
    fields = (field_rows.groupBy("report_id", "table_name", "object_name", "object_type")
              .agg(F.count_distinct("visual_id").alias("visual_count")))
    known = models.select(F.col("model_id").alias("bound_model_id"), F.lit(True).alias("model_known"))
    found = model_fields(models).select(
        F.col("model_id").alias("bound_model_id"), "table_name", "object_name", "object_type",
        F.lit(True).alias("found"))
    out = (fields.join(report_bindings(items), "report_id", "left")
           .join(known, "bound_model_id", "left")
           .join(found, ["bound_model_id", "table_name", "object_name", "object_type"], "left"))
    exists = F.when(F.col("model_known"), coalesce_false(F.col("found")))
    return out.select("report_id", "bound_model_id", "table_name", "object_name", "object_type",
                      "visual_count", exists.alias("exists_in_model"))


def unused_model_objects(models: DataFrame, uses: DataFrame, items: DataFrame) -> DataFrame:
    """Columns and measures of each model that no bound report uses.

    ``uses`` holds report_id, table_name, object_name, object_type rows from
    visual fields and report, page and visual filters.
    """
    objects = model_fields(models, ("Column", "Measure"))
    bindings = report_bindings(items).filter(F.col("bound_model_id").isNotNull())
    # Uses repeat heavily within a report: collapse them (map-side) before the join.
    used = (uses.select("report_id", "table_name", "object_name", "object_type").distinct()
            .join(bindings, "report_id")
            .select(F.col("bound_model_id").alias("model_id"), "table_name", "object_name", "object_type")
            .distinct())
    counts = bindings.groupBy(F.col("bound_model_id").alias("model_id")) \
        .agg(F.count_distinct("report_id").alias("bound_report_count"))
    return (objects.join(used, ["model_id", "table_name", "object_name", "object_type"], "left_anti")
            .join(counts, "model_id", "left")
            .select("model_id", "table_name", "object_name", "object_type",
                    F.coalesce(F.col("bound_report_count"), F.lit(0)).cast("long").alias("bound_report_count")))


def rebind_impact(rebinds: DataFrame, reports: DataFrame, models: DataFrame) -> DataFrame:
    """What each rebind (request_id, report_id, target_model_id) would break: fields the target lacks, and visuals that use them.

    Counts are NULL where the report's or the target's definition can't be read.
    """
    field = ["table_name", "object_name", "object_type"]
    uses = visual_objects(reports).select("report_id", "page_id", "visual_id", *field).distinct()
    found = model_fields(models).select(F.col("model_id").alias("target_model_id"), *field, F.lit(True).alias("found"))
    missing = F.col("found").isNull()
    used = rebinds.join(uses, "report_id").join(found, ["target_model_id", *field], "left")
    counts = used.groupBy("request_id").agg(
        F.count_distinct(F.struct(field)).alias("fields"), F.count_distinct(F.when(missing, F.struct(field))).alias("missing"),
        F.count_distinct(F.when(missing, F.struct("page_id", "visual_id"))).alias("broken"))
    known_reports = reports.select("report_id", F.lit(True).alias("report_known"))
    known_models = models.select(F.col("model_id").alias("target_model_id"), F.lit(True).alias("model_known"))
    joined = (rebinds.join(counts, "request_id", "left").join(known_reports, "report_id", "left").join(known_models, "target_model_id", "left"))
    both = F.col("report_known") & F.col("model_known")
    count = lambda known, name: F.when(known, F.coalesce(name, F.lit(0)))
    return joined.select("request_id", "report_id", "target_model_id", count(F.col("report_known"), "fields").alias("field_count"),
                         count(both, "missing").alias("missing_count"), count(both, "broken").alias("broken_visuals"))
