"""Table upkeep: loading files, compacting tables, refreshing tables and partitions.

Tables are catalog tables stored as parquet at an explicit location
(external tables), so a rewrite can go to a new folder and the table can be
repointed at it in one catalog operation: readers resolve the table to
either the old files or the new ones, never a mix. Old folders are left in
place for readers still using them.

Every refresh appends its request and outcome to a refresh log table.
"""

from __future__ import annotations

import math
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from semlake.session import session_conf

LOAD_MODES = {"overwrite": "overwrite", "append": "append"}
LOAD_FORMATS = {".csv": "csv", ".parquet": "parquet"}


class RefreshFailed(RuntimeError):
    """A refresh did not complete; raised instead of waiting forever."""


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _replace(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace the whole content of ``table``, also partitions that ``rows`` has nothing for."""
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        rows.write.insertInto(table, overwrite=True)


def _literal(value) -> str:
    """A partition value as a SQL literal of its type."""
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def load_table(spark: SparkSession, source: str, table: str, mode: str = "Overwrite",
               location: str | None = None) -> DataFrame:
    """Load one ``.csv`` (header row, comma delimiter) or ``.parquet`` file into ``table``.

    ``mode`` is 'Overwrite' (default) or 'Append'; anything else, or another
    file extension, raises ``ValueError`` before the table is touched. CSV is
    read with the schema of the existing table, or as text for a new one; an empty
    CSV field loads as NULL. ``location`` places a new table's files.
    """
    write_mode = LOAD_MODES.get(str(mode).lower())
    if write_mode is None:
        raise ValueError(f"mode must be 'Overwrite' or 'Append', not {mode!r}")
    ext = next((e for e in LOAD_FORMATS if source.lower().endswith(e)), None)
    if ext is None:
        raise ValueError(f"only .csv and .parquet files can be loaded, not {source!r}")
    exists = spark.catalog.tableExists(table)
    if LOAD_FORMATS[ext] == "parquet":
        df = spark.read.parquet(source)
    else:
        reader = (spark.read.option("header", True).option("sep", ",").option("multiLine", True)
                  .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
        if exists:
            reader = reader.schema(spark.table(table).schema)
        df = reader.csv(source)
    if exists:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in spark.table(table).schema])
        if write_mode == "overwrite":
            _replace(spark, table, df)
        else:
            df.write.insertInto(table)
    else:
        writer = df.write.format("parquet").mode(write_mode)
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(table)
    return spark.table(table)


def _folder_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def table_file_stats(spark: SparkSession, database: str) -> DataFrame:
    """Per catalog table of ``database``: data files, rows and bytes, from the files' metadata.

    Reads only the hidden ``_metadata`` column, so no data column is decoded.
    Columns: table_name, file_count, row_count, size_bytes.
    """
    parts = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        files = (spark.table(f"{database}.{t.name}")
                 .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
                 .groupBy("path").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size")))
        parts.append(files.agg(F.count(F.lit(1)).alias("file_count"), F.sum("rows").alias("row_count"),
                               F.sum("size").alias("size_bytes"))
                     .select(F.lit(t.name).alias("table_name"), "file_count", "row_count", "size_bytes"))
    schema = "table_name string, file_count long, row_count long, size_bytes long"
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact_table(spark: SparkSession, table: str, target_file_bytes: int = 128 * 1024 * 1024,
                  new_location: str | None = None) -> dict:
    """Rewrite ``table`` into fewer, larger files and repoint it; rows are unchanged.

    The number of output files is the table's size over ``target_file_bytes``
    (at least one, and at least one per partition of a partitioned table). Data goes to a new folder next to the old one, then the
    catalog entry is switched with ``ALTER TABLE ... SET LOCATION``.
    """
    df = spark.table(table)
    files_before = len(df.inputFiles())
    location = table_location(spark, table)
    size = _folder_bytes(spark, location)
    n_files = max(1, math.ceil(size / target_file_bytes))
    target = new_location or f"{location.rstrip('/')}_compacted_{uuid.uuid4().hex[:12]}"
    partition_cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    # Rebalancing splits a large partition over several tasks, each with a file of about the target size.
    dealt = df.hint("rebalance", *[F.col(c) for c in partition_cols]) if partition_cols else df.repartition(n_files)
    out = dealt.write.mode("errorifexists").format("parquet")
    if partition_cols:
        out = out.partitionBy(*partition_cols)
    with session_conf(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes)}):
        out.save(target)
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{target}'")
    if partition_cols:
        spark.sql(f"MSCK REPAIR TABLE {_quote(table)}")
    spark.catalog.refreshTable(table)
    after = spark.table(table)
    return {"table_name": table, "row_count": after.count(), "files_before": files_before,
            "files_after": len(after.inputFiles())}


def compact_tables(spark: SparkSession, database: str, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Compact every table of ``database``, one after another.

    Returns one row per table: table_name, row_count, files_before, files_after.
    """
    results = [compact_table(spark, f"{database}.{t.name}", target_file_bytes)
               for t in spark.catalog.listTables(database) if not t.isTemporary]
    schema = "table_name string, row_count long, files_before long, files_after long"
    rows = [(r["table_name"].split(".", 1)[-1], r["row_count"], r["files_before"], r["files_after"])
            for r in results]
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- refresh log

REFRESH_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("status_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("partition_name", T.StringType()),
    T.StructField("refresh_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])


def log_refresh(spark: SparkSession, log_table: str, request_id: str, model_id: int | None,
                status: str, refresh_type: str = "full", table_name: str | None = None,
                partition_name: str | None = None, message: str | None = None) -> None:
    """Append one status event of a refresh request to ``log_table`` (created when missing).

    ``log_table`` is a catalog table name, or a folder path (contains '/').
    """
    now = datetime.now(timezone.utc)
    row = [(request_id, model_id, now, now, table_name, partition_name, refresh_type, status, message)]
    df = spark.createDataFrame(row, REFRESH_LOG_SCHEMA)
    if "/" in log_table:
        df.write.mode("append").parquet(log_table)
    elif spark.catalog.tableExists(log_table):
        df.write.insertInto(log_table)
    else:
        df.write.format("parquet").saveAsTable(log_table)


REFRESH_TYPES = ("full", "dataOnly", "automatic", "calculate", "clearValues", "defragment")


def refresh_tables(spark: SparkSession, sources: dict[str, DataFrame], log_table: str,
                   model_id: int | None = None, refresh_type: str = "full",
                   derived: set[str] | None = None) -> str:
    """Reload tables from their sources, logging the request and its outcome.

    ``refresh_type``: 'full' and 'dataOnly' overwrite every table from its
    source; 'automatic' reloads only tables that do not exist yet (created
    from the source); 'calculate' reloads only the ``derived`` tables;
    'clearValues' leaves each table empty with its schema; 'defragment'
    compacts the tables' files. A failure is logged as 'Failed' and raised
    as ``RefreshFailed``.
    """
    if refresh_type not in REFRESH_TYPES:
        raise ValueError(f"refresh_type must be one of {REFRESH_TYPES}, not {refresh_type!r}")
    request_id = str(uuid.uuid4())
    log_refresh(spark, log_table, request_id, model_id, "InProgress", refresh_type)
    try:
        for table, source in sources.items():
            exists = spark.catalog.tableExists(table)
            if refresh_type == "automatic":
                if not exists:
                    source.write.format("parquet").saveAsTable(table)
                continue
            if refresh_type == "calculate" and table not in (derived or set()):
                continue
            if refresh_type == "defragment":
                compact_table(spark, table)
                continue
            cols = spark.table(table).columns
            data = source.select(*cols)
            if refresh_type == "clearValues":
                data = data.limit(0)
            _replace(spark, table, data)
    except Exception as exc:
        log_refresh(spark, log_table, request_id, model_id, "Failed", refresh_type, message=str(exc))
        raise RefreshFailed(f"refresh {request_id} failed: {exc}") from exc
    log_refresh(spark, log_table, request_id, model_id, "Completed", refresh_type)
    return request_id


def refresh_partitions(spark: SparkSession, table: str, source: DataFrame, partition_col: str,
                       values: list, log_table: str, model_id: int | None = None) -> str:
    """Reload only the named partitions of ``table`` from ``source``.

    Partitions that still have source rows are rewritten in one job with
    dynamic partition overwrite (files are staged and swapped in at commit,
    so a failed job leaves them as they were). A named partition whose
    source is now empty is overwritten with nothing, so it ends up empty
    rather than stale. Other partitions are not touched.
    """
    request_id = str(uuid.uuid4())
    names = ",".join(str(v) for v in values)
    log_refresh(spark, log_table, request_id, model_id, "InProgress", "full", table, names)
    cols = spark.table(table).columns
    rows = source.filter(F.col(partition_col).isin(values)).select(*cols)
    view = f"_refresh_source_{uuid.uuid4().hex[:12]}"
    try:
        present = {r[0] for r in rows.select(partition_col).distinct().toLocalIterator()}
        with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            rows.write.insertInto(table, overwrite=True)
        emptied = [v for v in values if v not in present]
        if emptied:
            spark.createDataFrame([], rows.schema).createOrReplaceTempView(view)
            data_cols = ", ".join(f"`{c}`" for c in cols if c != partition_col)
            for value in emptied:
                spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION (`{partition_col}` = {_literal(value)}) "
                          f"SELECT {data_cols} FROM {view}")
    except Exception as exc:
        log_refresh(spark, log_table, request_id, model_id, "Failed", "full", table, names, str(exc))
        raise RefreshFailed(f"refresh {request_id} failed: {exc}") from exc
    finally:
        spark.catalog.dropTempView(view)
    log_refresh(spark, log_table, request_id, model_id, "Completed", "full", table, names)
    return request_id
