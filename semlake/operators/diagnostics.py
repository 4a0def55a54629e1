"""Model diagnostics: lake mode, SQL endpoints, query fallback, synonyms, warming sets, reachability.

Inputs are the decoded current models (``current_models``) or snapshot
tables. Per-model checks that only look inside one definition are array
expressions within the row; anything that crosses rows is a join or an
aggregation keyed by model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semlake.functions.json import parse_json
from semlake.functions import schemas
from semlake.functions.expressions import coalesce_false
from semlake.session import shared_dir

# Reason texts for fallback reason codes 0 to 6, in code order.
FALLBACK_REASONS = [
    "No reason for fallback",
    "This table is not framed",
    "This object is a view in the lakehouse",
    "The table does not exist in the lakehouse",
    "Transient error",
    "Using OLS will result in fallback to DQ",
    "Using RLS will result in fallback to DQ",
]

# Reason codes whose tables need a full refresh (framing): not framed, transient error.
FRAMING_REASONS = [1, 4]

LAKE_MODE = "DirectLake"


def _partition_modes(models: DataFrame):
    return F.flatten(F.transform(F.coalesce(F.col("doc.model.tables"), F.array()),
                                 lambda t: F.coalesce(t.getField("partitions").getField("mode"),
                                                      F.array().cast("array<string>"))))


def lake_mode_models(models: DataFrame) -> DataFrame:
    """Whether any partition of the model is in DirectLake mode."""
    return models.select("model_id", coalesce_false(F.exists(_partition_modes(models),
                                                             lambda m: m == LAKE_MODE)).alias("is_direct_lake"))


def model_sql_endpoint(models: DataFrame) -> DataFrame:
    """Endpoint host and database id named in the DatabaseQuery expression of lake-mode models."""
    expr = F.get(F.filter(F.coalesce(F.col("doc.model.expressions"), F.array()),
                          lambda e: e.getField("name") == "DatabaseQuery"), 0).getField("expression")
    quoted = F.regexp_extract_all(expr, F.lit('"([^"]*)"'), 1)
    return (models.filter(F.exists(_partition_modes(models), lambda m: m == LAKE_MODE))
            .select("model_id", F.get(quoted, 0).alias("sql_endpoint"), F.get(quoted, 1).alias("database_id")))


def lake_source_tables(models: DataFrame) -> DataFrame:
    """Table, partition and source query of every DirectLake partition."""
    return (models.select("model_id", F.explode("doc.model.tables").alias("t"))
            .select("model_id", F.col("t.name").alias("table_name"), F.explode("t.partitions").alias("p"))
            .filter(F.col("p.mode") == LAKE_MODE)
            .select("model_id", "table_name", F.col("p.name").alias("partition_name"),
                    F.col("p.query").alias("source")))


def fallback_label(code):
    """Reason text of a fallback code; NULL for unknown codes."""
    names = F.array(*[F.lit(n) for n in FALLBACK_REASONS])
    return F.when(code.between(0, len(FALLBACK_REASONS) - 1), F.get(names, code))


def fallback_reasons(fallback: DataFrame) -> DataFrame:
    """Every fallback capture with its reason text (unknown codes give NULL)."""
    return fallback.select("model_id", "table_name", "captured_at", "fallback_reason_id",
                           fallback_label(F.col("fallback_reason_id")).alias("fallback_reason"))


def latest_fallback(fallback: DataFrame) -> DataFrame:
    """The latest capture per (model, table); ties go to the larger code, NULL smallest."""
    code = F.col("fallback_reason_id")
    key = F.struct("captured_at", F.coalesce(code.cast("long"), F.lit(-(2 ** 63))).alias("c"))
    return (fallback.groupBy("model_id", "table_name")
            .agg(F.max_by(code, key).alias("fallback_reason_id")))


def tables_to_frame(fallback: DataFrame) -> DataFrame:
    """Per model, the tables whose latest capture says they need framing."""
    return framing_lists(fallback).select("model_id", F.array_join("tables", ", ").alias("tables_to_frame"),
                                          F.size("tables").cast("int").alias("table_count"))


def framing_lists(fallback: DataFrame) -> DataFrame:
    """The same as lists: a table's name may itself hold a comma."""
    need = latest_fallback(fallback).filter(F.col("fallback_reason_id").isin(FRAMING_REASONS))
    return (need.groupBy("model_id")
            .agg(F.array_sort(F.collect_set("table_name")).alias("tables")))


def warm_perspective_columns(models: DataFrame, add_keys: bool = True) -> DataFrame:
    """Columns of each perspective, plus (``add_keys``) the keys of relationships inside it.

    A relationship is inside a perspective when both its tables have a column
    member there. Computed within each model's row, then exploded.
    """
    rels = F.coalesce(F.col("rels"), F.array())

    def members(p):
        tables = F.coalesce(p.getField("tables"), F.array())
        cols = F.flatten(F.transform(tables, lambda t: F.transform(
            F.coalesce(t.getField("columns"), F.array()),
            lambda c: F.struct(t.getField("name").alias("table_name"), c.getField("name").alias("column_name")))))
        with_cols = F.transform(F.filter(tables, lambda t: F.array_size(t.getField("columns")) > 0),
                                lambda t: t.getField("name"))
        inside = F.filter(rels, lambda r: F.array_contains(with_cols, r.getField("fromTable"))
                          & F.array_contains(with_cols, r.getField("toTable")))
        keys = F.flatten(F.transform(inside, lambda r: F.array(
            F.struct(r.getField("fromTable").alias("table_name"), r.getField("fromColumn").alias("column_name")),
            F.struct(r.getField("toTable").alias("table_name"), r.getField("toColumn").alias("column_name")))))
        return F.array_distinct(F.concat(cols, keys) if add_keys else cols)

    return (models.select("model_id", F.col("doc.model.relationships").alias("rels"),
                          F.explode("doc.model.perspectives").alias("p"))
            .select("model_id", F.col("p.name").alias("perspective_name"), members(F.col("p")).alias("m"))
            .select("model_id", "perspective_name", F.explode("m").alias("m"))
            .select("model_id", "perspective_name", "m.table_name", "m.column_name")
            .distinct())


def relationship_reachability(models: DataFrame) -> DataFrame:
    """Tables reachable from each table along relationships, with the fewest hops.

    Breadth-first search as repeated joins: each round extends the newest
    paths by one edge and keeps only pairs not reached before. Rounds are
    bounded by the longest shortest path in any model. The edges and each
    round's new pairs are checkpointed to the shared checkpoint folder, so
    the plan stays flat and nothing is pinned in executor memory.
    """
    shared_dir(models.sparkSession)
    edges = (models.select("model_id", F.explode("doc.model.relationships").alias("r"))
             .select("model_id", F.col("r.fromTable").alias("src"), F.col("r.toTable").alias("dst"))
             .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .distinct()
             .checkpoint())
    frontier = (edges.filter(F.col("src") != F.col("dst"))
                .select("model_id", F.col("src").alias("from_table"), F.col("dst").alias("to_table"),
                        F.lit(1).alias("hops")))
    reached = frontier
    hops = 1
    while True:
        hops += 1
        step = (frontier.alias("f")
                .join(edges.alias("e"), (F.col("f.model_id") == F.col("e.model_id"))
                      & (F.col("f.to_table") == F.col("e.src")))
                .select(F.col("f.model_id").alias("model_id"), F.col("f.from_table").alias("from_table"),
                        F.col("e.dst").alias("to_table"))
                .filter(F.col("from_table") != F.col("to_table"))
                .distinct()
                .join(reached, ["model_id", "from_table", "to_table"], "left_anti")
                .withColumn("hops", F.lit(hops))
                .checkpoint())
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
    return reached.select("model_id", "from_table", "to_table", F.col("hops").cast("int").alias("hops"))


def object_types(models: DataFrame) -> DataFrame:
    """Per (model, table, name): the bound object's type, Measure before Column before Hierarchy."""
    def named(arr, rank):
        return F.transform(F.coalesce(arr, F.array().cast("array<string>")),
                           lambda n: F.struct(n.alias("object_name"), F.lit(rank).alias("rank")))

    kinds = F.array(F.lit("Measure"), F.lit("Column"), F.lit("Hierarchy"))
    return (models.select("model_id", F.explode("doc.model.tables").alias("t"))
            .select("model_id", F.col("t.name").alias("table_name"),
                    F.explode(F.concat(named(F.col("t.measures.name"), 0), named(F.col("t.columns.name"), 1),
                                       named(F.col("t.hierarchies.name"), 2))).alias("o"))
            .groupBy("model_id", "table_name", F.col("o.object_name").alias("object_name"))
            .agg(F.min("o.rank").alias("rank"))
            .select("model_id", "table_name", "object_name", F.get(kinds, F.col("rank")).alias("bound_type")))


def list_synonyms(models: DataFrame) -> DataFrame:
    """One row per culture, entity and lower-cased term, with merged properties.

    Terms equal after lower-casing merge within an entity; each property
    takes its last given value in list order (``max_by`` over the position).
    """
    ling = (models.select("model_id", F.posexplode("doc.model.cultures").alias("culture", "c"))
            .select("model_id", "culture", parse_json("c.linguisticMetadata.content", schemas.LINGUISTIC).alias("l"))
            .select("model_id", "culture", F.col("l.Language").alias("culture_name"),
                    F.explode("l.Entities").alias("entity_key", "e")))
    binding = F.col("e.Definition.Binding")
    terms = (ling.select("model_id", "culture", "culture_name", "entity_key",
                         binding.getField("ConceptualEntity").alias("table_name"),
                         binding.getField("ConceptualProperty").alias("property"),
                         F.posexplode("e.Terms").alias("pos", "tm"))
             .select("*", F.posexplode(F.map_entries("tm")).alias("ipos", "kv"))
             .select("model_id", "culture", "culture_name", "entity_key", "table_name", "property",
                     F.struct("pos", "ipos").alias("at"),
                     F.lower(F.col("kv.key")).alias("synonym"), F.col("kv.value").alias("v")))

    def last_given(field: str):
        value = F.col(f"v.{field}")
        return F.max_by(value, F.when(value.isNotNull(), F.col("at"))).alias(field)

    merged = (terms.groupBy("model_id", "culture", "culture_name", "entity_key", "table_name", "property", "synonym")
              .agg(last_given("Type"), last_given("State"), last_given("Weight"), last_given("LastModified")))
    types = object_types(models)
    out = merged.join(types, (merged.model_id == types.model_id) & (merged.table_name == types.table_name)
                      & (merged.property == types.object_name), "left")
    return out.select(
        merged.model_id, "culture_name", merged.table_name,
        F.coalesce(F.col("property"), merged.table_name).alias("object_name"),
        F.when(F.col("property").isNull(), F.lit("Table")).otherwise(F.col("bound_type")).alias("object_type"),
        "synonym", F.col("Type").alias("type"), F.col("State").alias("state"),
        F.coalesce(F.col("Weight").try_cast("decimal(10,2)"), F.lit(0).cast("decimal(10,2)")).alias("weight"),
        F.col("LastModified").try_cast("timestamp").alias("last_modified"))
