"""Model catalog: flat listings of the objects inside semantic model definitions.

Every function takes the decoded current models (``sources.definitions.
current_models``: model_id, model_name, workspace_id, script, doc) and
returns one flat DataFrame for all models at once. Listings are narrow
transformations (``explode``/``inline``) -- no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semlake.functions.expressions import coalesce_false


def _tables(models: DataFrame) -> DataFrame:
    """One row per model table: model_id, t (the table struct)."""
    return models.select("model_id", F.explode("doc.model.tables").alias("t"))


def list_models(models: DataFrame) -> DataFrame:
    """Models with default mode, lake behaviour and compatibility level."""
    return models.select(
        "model_id", "model_name",
        F.col("doc.model.defaultMode").alias("default_mode"),
        F.col("doc.model.directLakeBehavior").alias("direct_lake_behavior"),
        F.col("doc.compatibilityLevel").try_cast("int").alias("compatibility_level"),
    )


def model_script(models: DataFrame) -> DataFrame:
    """The decoded definition text of each model, unchanged."""
    return models.select("model_id", "script")


def list_datasources(models: DataFrame) -> DataFrame:
    """One row per data source of each model."""
    return models.select("model_id", F.explode("doc.model.dataSources").alias("d")).select(
        "model_id", F.col("d.name").alias("datasource_name"),
        F.col("d.type").alias("datasource_type"), F.col("d.connection").alias("connection"))


def list_tables(models: DataFrame) -> DataFrame:
    """One row per model table; hidden defaults to false."""
    return _tables(models).select(
        "model_id", F.col("t.name").alias("table_name"),
        coalesce_false(F.col("t.isHidden")).alias("hidden"),
        F.col("t.dataCategory").alias("data_category"),
        F.col("t.description").alias("description"))


def list_columns(models: DataFrame) -> DataFrame:
    """One row per column of each model table."""
    return (_tables(models)
            .select("model_id", F.col("t.name").alias("table_name"), F.explode("t.columns").alias("c"))
            .select("model_id", "table_name", F.col("c.name").alias("column_name"),
                    F.col("c.dataType").alias("data_type")))


def list_partitions(models: DataFrame) -> DataFrame:
    """One row per partition of each model table."""
    return (_tables(models)
            .select("model_id", F.col("t.name").alias("table_name"),
                    F.explode("t.partitions").alias("p"))
            .select("model_id", "table_name", F.col("p.name").alias("partition_name"),
                    F.col("p.mode").alias("mode"), F.col("p.query").alias("query")))


def list_measures(models: DataFrame) -> DataFrame:
    """One row per measure of each model table."""
    return (_tables(models)
            .select("model_id", F.col("t.name").alias("table_name"), F.explode("t.measures").alias("m"))
            .select("model_id", "table_name", F.col("m.name").alias("measure_name"),
                    F.col("m.expression").alias("expression")))


def list_hierarchies(models: DataFrame) -> DataFrame:
    """One row per level of each hierarchy, with its zero-based position."""
    return (_tables(models)
            .select("model_id", F.col("t.name").alias("table_name"),
                    F.explode("t.hierarchies").alias("h"))
            .select("model_id", "table_name", F.col("h.name").alias("hierarchy_name"),
                    F.posexplode("h.levels").alias("level_ordinal", "l"))
            .select("model_id", "table_name", "hierarchy_name",
                    F.col("level_ordinal").cast("int").alias("level_ordinal"),
                    F.col("l.name").alias("level_name"), F.col("l.column").alias("column_name")))


def list_relationships(models: DataFrame) -> DataFrame:
    """One row per relationship of each model."""
    return models.select("model_id", F.explode("doc.model.relationships").alias("r")).select(
        "model_id", F.col("r.fromTable").alias("from_table"), F.col("r.fromColumn").alias("from_column"),
        F.col("r.toTable").alias("to_table"), F.col("r.toColumn").alias("to_column"))


def list_roles(models: DataFrame, include_members: bool = True) -> DataFrame:
    """Roles of every model; with members, one row per role and member (NULL when none)."""
    roles = models.select("model_id", F.explode("doc.model.roles").alias("r"))
    if not include_members:
        return roles.select("model_id", F.col("r.name").alias("role_name"),
                            F.col("r.modelPermission").alias("model_permission"),
                            F.size(F.coalesce(F.col("r.members"), F.array())).alias("member_count"))
    return (roles
            .select("model_id", F.col("r.name").alias("role_name"),
                    F.col("r.modelPermission").alias("model_permission"),
                    F.explode_outer("r.members").alias("m"))
            .select("model_id", "role_name", "model_permission",
                    F.col("m.memberName").alias("member_name")))


def list_row_security(models: DataFrame) -> DataFrame:
    """One row per table permission of each role."""
    return (models.select("model_id", F.explode("doc.model.roles").alias("r"))
            .select("model_id", F.col("r.name").alias("role_name"),
                    F.explode("r.tablePermissions").alias("p"))
            .select("model_id", "role_name", F.col("p.name").alias("table_name"),
                    F.col("p.filterExpression").alias("filter_expression")))


def list_calculation_items(models: DataFrame) -> DataFrame:
    """One row per calculation item, with its zero-based position."""
    return (_tables(models)
            .select("model_id", F.col("t.name").alias("table_name"),
                    F.posexplode("t.calculationGroup.calculationItems").alias("item_ordinal", "i"))
            .select("model_id", "table_name", F.col("item_ordinal").cast("int").alias("item_ordinal"),
                    F.col("i.name").alias("item_name"), F.col("i.expression").alias("expression")))


def list_perspectives(models: DataFrame) -> DataFrame:
    """Members of every perspective, one row per column, measure or hierarchy entry."""
    members = F.concat(
        F.transform(F.coalesce(F.col("pt.columns"), F.array()),
                    lambda c: F.struct(c.getField("name").alias("object_name"),
                                       F.lit("Column").alias("object_type"))),
        F.transform(F.coalesce(F.col("pt.measures"), F.array()),
                    lambda c: F.struct(c.getField("name").alias("object_name"),
                                       F.lit("Measure").alias("object_type"))),
        F.transform(F.coalesce(F.col("pt.hierarchies"), F.array()),
                    lambda c: F.struct(c.getField("name").alias("object_name"),
                                       F.lit("Hierarchy").alias("object_type"))),
    )
    return (models.select("model_id", F.explode("doc.model.perspectives").alias("p"))
            .select("model_id", F.col("p.name").alias("perspective_name"),
                    F.explode("p.tables").alias("pt"))
            .select("model_id", "perspective_name", F.col("pt.name").alias("table_name"),
                    F.explode(members).alias("o"))
            .select("model_id", "perspective_name", "table_name", "o.object_name", "o.object_type"))


def list_translations(models: DataFrame) -> DataFrame:
    """One row per translation of each culture."""
    return (models.select("model_id", F.explode("doc.model.cultures").alias("c"))
            .select("model_id", F.col("c.name").alias("culture_name"),
                    F.explode("c.translations").alias("t"))
            .select("model_id", "culture_name", F.col("t.table").alias("table_name"),
                    F.col("t.object").alias("object_name"), F.col("t.caption").alias("caption")))


def list_expressions(models: DataFrame) -> DataFrame:
    """One row per shared expression of each model."""
    return models.select("model_id", F.explode("doc.model.expressions").alias("e")).select(
        "model_id", F.col("e.name").alias("expression_name"), F.col("e.expression").alias("expression"))


def list_annotations(models: DataFrame) -> DataFrame:
    """Annotations on each model and on its tables, from one pass over the model rows."""
    ann = "struct<object_type: string, table_name: string, annotation_name: string, value: string>"

    def rows(arr, otype, table):
        return F.transform(F.coalesce(arr, F.array().cast("array<struct<name: string, value: string>>")),
                           lambda a: F.struct(F.lit(otype).alias("object_type"), table.alias("table_name"),
                                              a.getField("name").alias("annotation_name"),
                                              a.getField("value").alias("value")))

    tables = F.flatten(F.transform(F.coalesce(F.col("doc.model.tables"), F.array()),
                                   lambda t: rows(t.getField("annotations"), "Table", t.getField("name"))))
    model_level = rows(F.col("doc.model.annotations"), "Model", F.lit(None).cast("string"))
    return (models.select("model_id", F.explode(F.concat(model_level, tables).cast(f"array<{ann}>")).alias("a"))
            .select("model_id", "a.*"))


def format_for_display(text):
    """Line feeds become ``<br>`` and tabs ``&emsp;``; everything else is kept."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit("<br>")), F.lit("\t"), F.lit("&emsp;"))


def format_expressions(models: DataFrame) -> DataFrame:
    """Measure expressions and partition queries rewritten for HTML display (one pass per table)."""
    def objects(arr, otype, text_field):
        return F.transform(F.coalesce(arr, F.array()), lambda o: F.struct(
            F.lit(otype).alias("object_type"), o.getField("name").alias("object_name"),
            o.getField(text_field).alias("text")))

    return (models.select("model_id", F.explode("doc.model.tables").alias("t"))
            .select("model_id", F.col("t.name").alias("table_name"),
                    F.explode(F.concat(objects(F.col("t.measures"), "Measure", "expression"),
                                       objects(F.col("t.partitions"), "Partition", "query"))).alias("o"))
            .select("model_id", "table_name", "o.object_type", "o.object_name",
                    format_for_display(F.col("o.text")).alias("formatted")))


