"""Reloading model tables from the lakehouse tables behind them, many models in one job.

All refreshes append to one folder, the store:

* ``rows``  -- every source row read, with its cells in the types that the model declares. Rows with
  a value that doesn't fit stand apart, with the reason (``status`` is 'loaded' or 'rejected').
* ``loads`` -- one row per partition loaded. It is written last, so a refresh that fails changes nothing.
* ``refresh_log`` -- a request per model with its status events.

A table's content is what its latest load wrote; older rows are never mixed in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semlake.plans.tables import REFRESH_LOG_SCHEMA, RefreshFailed
from semlake.session import shared_dir

#: Per declared type: the texts that fit, and the type that they are stored as. Other types are stored as text.
CELL_TYPES = {
    "int64": (r"\A-?\d+\z", "long"),
    "double": (r"\A-?\d+(\.\d+)?\z", "double"),
    "decimal": (r"\A-?\d+(\.\d+)?\z", "decimal(38,10)"),
    "boolean": (r"\A(true|false)\z", "boolean"),
    "dateTime": (r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z", "timestamp"),
}
ROWS = ("model_id long, table_name string, partition_name string, cells map<string, variant>, "
        "reason string, refresh_id string, status string")
LOADS = ("model_id long, table_name string, partition_name string, loaded_rows long, rejected_rows long, "
         "refresh_id string, loaded_at timestamp")


def lakehouse_table(table_name: Column) -> Column:
    """The lakehouse table behind a model table."""
    return F.concat(F.lit("dbo."), F.replace(table_name, F.lit(" "), F.lit("_")))


def stored_cell(value: Column, data_type: str) -> Column:
    """A cell's text in the type that ``data_type`` of ``CELL_TYPES`` is stored as; NULL when it doesn't fit."""
    pattern, stored = CELL_TYPES[data_type]
    return F.when(value.rlike(pattern), value).try_cast(stored)


def typed_cell(value: Column, data_type: Column) -> Column:
    """A cell's text as a value of the declared type; NULL when it doesn't fit."""
    typed = F
    for name in CELL_TYPES:
        typed = typed.when(data_type == name, stored_cell(value, name).cast("variant"))
    return typed.otherwise(value.cast("variant"))


def partition_sources(models: DataFrame) -> DataFrame:
    """Every partition of every model table with its lakehouse table and the table's columns."""
    return (models.select("model_id", F.explode("doc.model.tables").alias("t"))
            .select("model_id", F.col("t.name").alias("table_name"),
                    F.coalesce("t.columns", F.array()).alias("columns"), F.explode("t.partitions").alias("p"))
            .select("model_id", "table_name", F.col("p.name").alias("partition_name"),
                    F.regexp_extract("p.query", r"(?s)FROM (.*)", 1).alias("source_table"), "columns"))


def load_rows(partitions: DataFrame, lakehouse_rows: DataFrame) -> DataFrame:
    """The source rows of ``partitions`` with typed ``cells``, and the ``reason`` why a row is refused.

    Absent cells are NULL, and cells that the model has no column for are left out.
    """
    found = lakehouse_rows.join(partitions, ["model_id", "partition_name", "source_table"])
    # Spark can't foresee the condition, so it doesn't copy these steps into every place that uses them.
    once = lambda value: F.when(F.spark_partition_id() >= 0, value)
    texts = found.withColumn("texts", once(F.map_from_entries("cells")))
    declared = F.transform("columns", lambda c: F.struct(c["name"].alias("name"), c["dataType"].alias("type"),
                                                         F.col("texts")[c["name"]].alias("text")))
    typed = texts.withColumn("typed", once(F.transform(declared, lambda c: F.struct(
        c["name"].alias("name"), typed_cell(c["text"], c["type"]).alias("value"), c["text"].alias("text"), c["type"].alias("type")))))
    wrong = F.filter("typed", lambda c: c["text"].isNotNull() & c["value"].isNull())
    reasons = F.transform(wrong, lambda c: F.concat(c["name"], F.lit(": "), c["text"], F.lit(" is no "), c["type"]))
    return (typed.withColumn("reasons", once(reasons))
            .select("model_id", "table_name", "partition_name",
                    F.map_from_entries(F.transform("typed", lambda c: F.struct(c["name"], c["value"]))).alias("cells"),
                    F.when(F.size("reasons") > 0, F.array_join("reasons", "; ")).alias("reason")))


def unusable_tables(partitions: DataFrame) -> DataFrame:
    """Tables that can't be loaded as they declare a column twice or without a name: ``model_id`` and the ``problem``."""
    names = F.col("columns.name")
    repeated = F.filter(F.array_distinct(names), lambda name: F.size(F.filter(names, lambda other: other == name)) > 1)
    problem = (F.when(F.exists(names, lambda name: name.isNull()), F.concat(F.col("table_name"), F.lit(" has a column without a name")))
               .when(F.size(F.array_distinct(names)) < F.size(names), F.concat(F.col("table_name"), F.lit(" declares twice: "), F.array_join(repeated, ", "))))
    return partitions.select("model_id", problem.alias("problem")).filter("problem IS NOT NULL")


def log_requests(targets: DataFrame, store: str, refresh_id: str, status: str, message: str | Column | None = None) -> None:
    """One status event for the request of each model; ``message`` may come from a column of ``targets``."""
    events = targets.groupBy("model_id").agg(F.min(F.lit(message).cast("string")).alias("message")).withColumns({
        "request_id": F.concat(F.lit(refresh_id + "-"), F.col("model_id")), "status_at": F.current_timestamp(),
        "logged_at": F.current_timestamp(), "table_name": F.lit(None), "partition_name": F.lit(None),
        "refresh_type": F.lit("full"), "status": F.lit(status)})
    events.select([F.col(f.name).cast(f.dataType) for f in REFRESH_LOG_SCHEMA]).write.mode("append").parquet(f"{store}/refresh_log")


def refresh_models(spark: SparkSession, models: DataFrame, lakehouse_rows: DataFrame, store: str,
                   only: DataFrame | None = None) -> DataFrame:
    """Fully reload all tables of ``models``, or those that ``only`` names (model_id, table_name).

    Each model with a table to load has a request of its own in the log. Returned are ``model_id``, ``table_name``,
    ``partition_name``, ``loaded_rows`` and ``rejected_rows``, also for partitions without rows. A failure is logged
    and raised as ``RefreshFailed``; the tables then keep their content. A model with a table that can't be loaded (a
    column declared twice or without a name) is logged as failed and left as it is, while the others load.
    """
    refresh_id = str(uuid.uuid4())
    shared_dir(spark)
    partitions = partition_sources(models)
    if only is not None:
        partitions = partitions.join(only, ["model_id", "table_name"], "left_semi")
    partitions = partitions.checkpoint()
    unusable = unusable_tables(partitions)
    targets = (partitions if only is None else only).join(unusable, "model_id", "left_anti")
    log_requests(unusable, store, refresh_id, "Failed", F.col("problem"))
    partitions = partitions.join(unusable, "model_id", "left_anti")
    log_requests(targets, store, refresh_id, "InProgress")
    try:
        (load_rows(partitions, lakehouse_rows)
         .withColumns({"refresh_id": F.lit(refresh_id), "status": F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")})
         .write.mode("append").partitionBy("refresh_id", "status").parquet(f"{store}/rows"))
        key = ["model_id", "table_name", "partition_name"]
        written = spark.read.schema(ROWS).parquet(f"{store}/rows").filter(F.col("refresh_id") == refresh_id)
        counts = written.groupBy(key).agg(F.count_if(F.col("status") == "loaded").alias("loaded_rows"),
                                          F.count_if(F.col("status") == "rejected").alias("rejected_rows"))
        (partitions.select(key).join(counts, key, "left").fillna(0, ["loaded_rows", "rejected_rows"])
         .withColumns({"refresh_id": F.lit(refresh_id), "loaded_at": F.current_timestamp()})
         .write.mode("append").parquet(f"{store}/loads"))
    except Exception as exc:
        log_requests(targets, store, refresh_id, "Failed", str(exc))
        raise RefreshFailed(f"refresh {refresh_id} failed: {exc}") from exc
    log_requests(targets, store, refresh_id, "Completed")
    loads = spark.read.schema(LOADS).parquet(f"{store}/loads")
    return loads.filter(F.col("refresh_id") == refresh_id).drop("refresh_id", "loaded_at")


def current_rows(spark: SparkSession, store: str) -> DataFrame:
    """The rows that each model table holds since its latest load."""
    latest = (spark.read.schema(LOADS).parquet(f"{store}/loads").groupBy("model_id", "table_name")
              .agg(F.max_by("refresh_id", F.struct("loaded_at", "refresh_id")).alias("refresh_id")))
    rows = spark.read.schema(ROWS).parquet(f"{store}/rows").filter(F.col("status") == "loaded")
    return rows.join(latest, ["model_id", "table_name", "refresh_id"]).select("model_id", "table_name", "partition_name", "cells")


def model_table(spark: SparkSession, models: DataFrame, store: str, model_id: int, table_name: str) -> DataFrame:
    """One model table with a column for each that the model declares."""
    own = partition_sources(models.filter(F.col("model_id") == model_id)).filter(F.col("table_name") == table_name)
    columns = own.select("columns").first()
    if columns is None:
        raise ValueError(f"model {model_id} has no table {table_name!r}")
    rows = current_rows(spark, store).filter((F.col("model_id") == model_id) & (F.col("table_name") == table_name))
    return rows.select([F.col("cells")[c["name"]].cast(CELL_TYPES.get(c["dataType"], ("", "string"))[1]).alias(c["name"])
                        for c in columns["columns"]])


def warm_columns(spark: SparkSession, columns: DataFrame, store: str) -> DataFrame:
    """Read the listed columns (model_id, table_name, column_name) of each table once and keep them in memory.

    One job reads them; each of its tasks goes through its rows table by table. Returned are the kept rows. They are
    also the view ``warmed_columns``, until the next call: ``spark.catalog.uncacheTable("warmed_columns")`` releases the memory.
    """
    if spark.catalog.tableExists("warmed_columns"):
        spark.catalog.uncacheTable("warmed_columns")
    listed = columns.groupBy("model_id", "table_name").agg(F.collect_set("column_name").alias("names"))
    kept = (current_rows(spark, store).join(listed, ["model_id", "table_name"])
            .select("model_id", "table_name", F.map_filter("cells", lambda name, _: F.array_contains("names", name)).alias("cells"))
            .sortWithinPartitions("model_id", "table_name").persist())
    kept.count()
    kept.createOrReplaceTempView("warmed_columns")
    return kept


def warm_columns_report(resident: DataFrame, lakehouse_rows: DataFrame) -> DataFrame:
    """Read the resident columns of each model table from its lakehouse rows, and report what was found.

    ``resident`` lists columns (model_id, table_name, column_name). One row per table: the columns that its rows
    have (``columns_read``) and lack (``columns_missed``), how many rows were read, and whether all columns were
    found (``covered``). Tasks go through their rows table by table.
    """
    listed = resident.groupBy("model_id", "table_name").agg(F.collect_set("column_name").alias("names")).withColumn(
        "source_table", lakehouse_table(F.col("table_name")))
    read = (lakehouse_rows.join(listed, ["model_id", "source_table"])
            .select("model_id", "table_name", F.filter("cells", lambda cell: F.array_contains("names", cell["name"])).alias("cells"))
            .sortWithinPartitions("model_id", "table_name"))
    # One more entry without a name counts the row itself.
    names = F.concat(F.coalesce("cells.name", F.array()), F.array(F.lit(None).cast("string")))
    found = read.select("model_id", "table_name", F.explode(names).alias("name")).groupBy("model_id", "table_name").agg(
        F.collect_set("name").alias("found"), F.count_if(F.col("name").isNull()).alias("n"))
    joined = listed.join(found, ["model_id", "table_name"], "left").withColumn("found", F.coalesce("found", F.array()))
    text = lambda columns: F.array_join(F.array_sort(columns), ", ")
    missed = F.array_except("names", "found")
    return joined.select(
        "model_id", "table_name", text(F.col("found")).alias("columns_read"), text(missed).alias("columns_missed"),
        F.when(F.size("found") > 0, F.col("n")).otherwise(0).cast("long").alias("rows_read"), (F.size(missed) == 0).alias("covered"))
