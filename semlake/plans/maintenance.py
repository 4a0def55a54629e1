"""Diagnose -> refresh -> warm: maintenance sequences over models and their tables.

The decisions (which tables to frame, which columns were resident) are
DataFrame jobs. Acting on them -- starting a refresh, reading columns into
memory -- is one call per model or per table, so only the short list of
targets (model ids, table and column names) is brought to the driver, and
it is streamed with ``toLocalIterator`` rather than collected at once.

Refreshing a model is delegated to a ``refresh(model_id, tables)`` callable
(for example ``plans.tables.refresh_tables`` over the model's sources);
reading a table to a ``read(model_id, table)`` callable returning a DataFrame.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semlake.operators.diagnostics import fallback_reasons, framing_lists
from semlake.operators.storage import resident_columns
from semlake.plans.tables import RefreshFailed, log_refresh
from semlake.session import shared_dir

Refresh = Callable[[int, list], None]
Reader = Callable[[int, str], DataFrame]


def frame_fallback_tables(spark: SparkSession, fallback: DataFrame, refresh: Refresh, log_table: str,
                          labels_path: str | None = None) -> DataFrame:
    """Fully refresh exactly the tables whose latest capture says they need framing.

    Labels every capture with its reason text (written to ``labels_path``
    when given), starts one full refresh per model covering its tables, and
    logs each request with its final status. A failed refresh is logged and
    raised as ``RefreshFailed``. Returns the per-model framing list.
    """
    if labels_path:
        fallback_reasons(fallback).write.mode("errorifexists").parquet(labels_path)
    shared_dir(spark)
    targets = framing_lists(fallback).checkpoint()
    for row in targets.toLocalIterator():
        run_refresh(spark, row.model_id, list(row.tables), refresh, log_table)
    return targets.select("model_id", F.array_join("tables", ", ").alias("tables_to_frame"),
                          F.size("tables").cast("int").alias("table_count"))


def run_refresh(spark: SparkSession, model_id: int, tables: list, refresh: Refresh, log_table: str) -> str:
    """One logged full refresh of ``tables`` of a model; raises on failure."""
    request_id = str(uuid.uuid4())
    log_refresh(spark, log_table, request_id, model_id, "InProgress", "full")
    try:
        refresh(model_id, tables)
    except Exception as exc:
        log_refresh(spark, log_table, request_id, model_id, "Failed", "full", message=str(exc))
        raise RefreshFailed(f"refresh of model {model_id} failed: {exc}") from exc
    log_refresh(spark, log_table, request_id, model_id, "Completed", "full")
    return request_id


def warm_columns(columns: DataFrame, read: Reader) -> list[DataFrame]:
    """Read each table's listed columns once, one table at a time, and keep them in memory.

    ``columns`` has model_id, table_name, column_name. Returns the persisted
    DataFrames (unpersist them to release memory).
    """
    per_table = (columns.groupBy("model_id", "table_name")
                 .agg(F.array_sort(F.collect_set("column_name")).alias("cols")))
    warmed = []
    for row in per_table.orderBy("model_id", "table_name").toLocalIterator():
        df = read(row.model_id, row.table_name).select(*[F.col(f"`{c}`") for c in row.cols]).persist()
        df.count()
        warmed.append(df)
    return warmed


def warm_resident_columns(spark: SparkSession, dictionaries: DataFrame, refresh: Refresh, read: Reader,
                          log_table: str, snapshot_path: str) -> tuple[DataFrame, list[DataFrame]]:
    """Snapshot resident columns, refresh their models, then read exactly those columns again.

    The snapshot is written to ``snapshot_path`` before any refresh starts,
    so it reflects residency before the refresh.
    """
    resident_columns(dictionaries).write.mode("errorifexists").parquet(snapshot_path)
    snapshot = spark.read.parquet(snapshot_path)
    for row in snapshot.select("model_id").distinct().orderBy("model_id").toLocalIterator():
        run_refresh(spark, row.model_id, [], refresh, log_table)
    return snapshot, warm_columns(snapshot, read)


def warm_perspectives(columns: DataFrame, read: Reader) -> list[DataFrame]:
    """Read the columns chosen for perspectives, table by table (see ``warm_perspective_columns``)."""
    return warm_columns(columns.select("model_id", "table_name", "column_name").distinct(), read)
