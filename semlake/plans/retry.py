"""Reloading exactly what failed refreshes left stale: whole models, tables and single partitions in one go.

Reloads append to a folder, the store:

* ``rows``  -- the source rows of everything reloaded.
* ``loads`` -- one row per object reloaded. It is written last, so a reload that fails changes nothing.
* ``refresh_log`` -- a request per model with its status events.

A row is current until a later load covers its partition, so objects that weren't named keep their rows.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semlake.operators.refresh import LOADING_TYPES
from semlake.plans.model_refresh import lakehouse_table, log_requests
from semlake.plans.tables import RefreshFailed

SCOPE = ["model_id", "table_name", "partition_name"]


def stale_scopes(status: DataFrame) -> DataFrame:
    """What failed refreshes left stale: a model, a table of it or a partition, never one inside another.

    ``status`` has one row per refresh request. A failure is settled by a later completed refresh of the same
    object or of one that contains it. ``table_name`` and ``partition_name`` are NULL where all are meant.
    """
    loading = status.filter(F.col("refresh_type").isin(*LOADING_TYPES)).select(
        "model_id", "table_name", F.when(F.col("table_name").isNotNull(), F.col("partition_name")).alias("partition_name"),
        "status", "last_status_at")
    whole, table = F.col("table_name").isNull(), F.col("table_name").isNotNull() & F.col("partition_name").isNull()

    done = loading.filter(F.col("status") == "Completed").groupBy(SCOPE).agg(F.max("last_status_at").alias("done_at"))
    failed = (loading.filter(F.col("status") == "Failed")
              .join(done.filter(whole).select("model_id", F.col("done_at").alias("model_done")), "model_id", "left")
              .join(done.filter(table).select("model_id", "table_name", F.col("done_at").alias("table_done")), SCOPE[:2], "left")
              .join(done.filter("partition_name is not null").withColumnRenamed("done_at", "partition_done"), SCOPE, "left"))
    settled = F.greatest("model_done", "table_done", "partition_done") > F.col("last_status_at")
    scopes = failed.filter(~F.coalesce(settled, F.lit(False))).groupBy(SCOPE).agg(
        F.count("*").alias("open_requests"), F.max("last_status_at").alias("last_failed_at"))

    in_model = scopes.filter(whole).select("model_id", F.lit(True).alias("in_model"))
    in_table = scopes.filter(table).select("model_id", "table_name", F.lit(True).alias("in_table"))
    widest = scopes.join(in_model, "model_id", "left").join(in_table, SCOPE[:2], "left").select(
        "model_id", F.when(F.col("in_model").isNull(), F.col("table_name")).alias("table_name"),
        F.when(F.col("in_model").isNull() & F.col("in_table").isNull(), F.col("partition_name")).alias("partition_name"),
        "open_requests", "last_failed_at")
    return widest.groupBy(SCOPE).agg(F.sum("open_requests").alias("open_requests"), F.max("last_failed_at").alias("last_failed_at"))


#: How wide a scope is, and what a source row must have in common with it.
WIDTHS = [("table_name IS NULL", ["model_id"]), ("table_name IS NOT NULL AND partition_name IS NULL", ["model_id", "source_table"]),
          ("table_name IS NOT NULL AND partition_name IS NOT NULL", ["model_id", "source_table", "partition_name"])]


def _by_width(scopes: DataFrame) -> list[tuple[DataFrame, list[str]]]:
    """Whole models, whole tables and single partitions apart, each with the columns to join source rows on."""
    return [(scopes.filter(which).withColumn("source_table", lakehouse_table(F.col("table_name"))), keys) for which, keys in WIDTHS]


def reload(spark: SparkSession, scopes: DataFrame, source_rows: DataFrame, store: str) -> DataFrame:
    """Replace the rows of ``scopes`` in the store; returns ``scopes`` with ``rows_reloaded``.

    Each model has one request in the log for all its objects. A failure is logged and raised as
    ``RefreshFailed``; the store then keeps its content.
    """
    refresh_id = str(uuid.uuid4())
    scopes.write.parquet(f"{store}/requests/{refresh_id}")
    scopes = spark.read.parquet(f"{store}/requests/{refresh_id}")
    log_requests(scopes, store, refresh_id, "InProgress")
    try:
        for some, keys in _by_width(scopes):
            # No scope lies inside another, so no row is found twice.
            wanted = some.select(*keys, F.struct(SCOPE).alias("scope"))
            (source_rows.join(wanted, keys).select("model_id", "source_table", "partition_name", "cells", F.lit(refresh_id).alias("refresh_id"), "scope")
             .write.mode("append").parquet(f"{store}/rows"))
        counts = (spark.read.parquet(f"{store}/rows").filter(F.col("refresh_id") == refresh_id)
                  .groupBy("scope").agg(F.count("*").alias("n")))
        same = F.lit(True)
        for name in SCOPE:
            same = same & scopes[name].eqNullSafe(F.col(f"scope.{name}"))
        loads = scopes.join(counts, same, "left").select(scopes["*"], F.coalesce("n", F.lit(0)).cast("long").alias("rows_reloaded"))
        loads.withColumns({"refresh_id": F.lit(refresh_id), "loaded_at": F.lit(datetime.now(timezone.utc))}) \
            .write.mode("append").parquet(f"{store}/loads")
    except Exception as exc:
        log_requests(scopes, store, refresh_id, "Failed", str(exc))
        raise RefreshFailed(f"refresh {refresh_id} failed: {exc}") from exc
    log_requests(scopes, store, refresh_id, "Completed")
    return spark.read.parquet(f"{store}/loads").filter(F.col("refresh_id") == refresh_id).drop("refresh_id", "loaded_at")


def current_rows(spark: SparkSession, store: str) -> DataFrame:
    """The rows in the store that no later load has replaced."""
    loads = spark.read.parquet(f"{store}/loads")
    times = loads.select("refresh_id", "loaded_at").distinct()
    rows = spark.read.parquet(f"{store}/rows").join(times, "refresh_id")
    for i, (some, keys) in enumerate(_by_width(loads)):
        rows = rows.join(some.groupBy(keys).agg(F.max("loaded_at").alias(f"latest_{i}")), keys, "left")
    latest = F.greatest(*[f"latest_{i}" for i in range(len(WIDTHS))])
    return rows.filter(~F.coalesce(latest > F.col("loaded_at"), F.lit(False))).select("model_id", "source_table", "partition_name", "cells")
