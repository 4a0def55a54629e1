"""Structured Streaming over the refresh log: current request status and failure alerts.

The refresh log is a stream of status events that arrive late and are
sometimes delivered twice. Both jobs keep their state in Spark's state store
(checkpointed), so a stopped job restarts from its checkpoint without losing
or double counting events. No event may be dropped, so the state grows with the
log: RocksDB holds it on local disk, with a bounded share in memory.

Sinks are written with ``foreachBatch`` into one folder per micro-batch id
(``batch=<id>``), overwritten on replay, which makes every write idempotent:
re-running a batch after a failure gives the same files.

* Status: events are de-duplicated (exact repeats once), then aggregated per
  request in update mode. Each batch writes the requests it changed; the
  current table is the newest row per request (``current_status``).
* Alerts: each micro-batch takes the earliest failure per request in the
  batch and keeps only requests that no earlier batch alerted; the alert
  table is the state, so a request is alerted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semlake.operators.refresh import EVENT_COLUMNS, event_order_key
from semlake.session import run_dir, session_conf

STATUS_COLUMNS = ["request_id", "model_id", "refresh_type", "table_name", "partition_name", "status", "message",
                  "first_status_at", "last_status_at", "event_count"]

_STATE_STORE = "spark.sql.streaming.stateStore"
#: Recorded in a query's checkpoint when it first starts.
STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_log_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of files as a stream, oldest files first; a batch takes all new files unless limited."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def status_updates(events: DataFrame) -> DataFrame:
    """Streaming per-request status: de-duplicated events aggregated per request."""
    latest = F.struct("model_id", "refresh_type", "table_name", "partition_name", "status", "message")
    return (events.select(F.lower("request_id").alias("request_id"), *EVENT_COLUMNS[1:])
            .dropDuplicates(EVENT_COLUMNS)
            .groupBy("request_id")
            .agg(F.max_by(latest, event_order_key()).alias("l"),
                 F.min("status_at").alias("first_status_at"),
                 F.max("status_at").alias("last_status_at"),
                 F.count(F.lit(1)).alias("event_count"))
            .select("request_id", "l.model_id", "l.refresh_type", "l.table_name", "l.partition_name",
                    "l.status", "l.message", "first_status_at", "last_status_at", "event_count"))


def start_query(spark: SparkSession, writer, available_now: bool, state_partitions: int | None):
    """Start a streaming write; ``state_partitions`` sizes its state store on the first start.

    The partition count of stateful operators is fixed in the checkpoint when
    a query first starts, so it is set only for that moment and restored.
    With ``available_now`` the call processes everything available and returns.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    with session_conf(spark, STATE_ON_DISK | settings):
        handle = writer.start()
    if available_now:
        handle.awaitTermination()
    return handle


def _batch_writer(table_dir: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")
    return write


def run_status_stream(spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      state_partitions: int | None = None):
    """Start the status job; with ``available_now`` it processes what is there and stops."""
    writer = (status_updates(read_log_stream(spark, source_dir, schema, max_files_per_trigger))
              .writeStream.outputMode("update").foreachBatch(_batch_writer(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    return start_query(spark, writer, available_now, state_partitions)


def _last_compaction(spark: SparkSession, table_dir: str):
    """The last batch that is compacted and the folder of its rows, or None."""
    done = f"{table_dir.rstrip('/')}_compacted/done"
    return spark.read.parquet(done).orderBy(F.desc("upto")).first() if _path_exists(spark, done) else None


def current_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-status table: the newest row per request over all written batches.

    Batches that are compacted are read from there; their own folders may be gone.
    """
    updates, compacted = spark.read.parquet(table_dir), _last_compaction(spark, table_dir)
    if compacted:
        updates = updates.filter(F.col("batch") > compacted["upto"]).unionByName(spark.read.parquet(compacted["folder"]))
    row = F.struct(*STATUS_COLUMNS[1:])
    return (updates.groupBy("request_id").agg(F.max_by(row, "batch").alias("r"))
            .select("request_id", "r.*"))


def compact_status(spark: SparkSession, table_dir: str) -> int:
    """Put the newest row per request of all batches so far into one folder; returns the last batch it covers.

    The result of ``current_status`` stays the same. It no longer reads the folders ``batch=<id>`` up to that batch, so all of them but the
    latest can be deleted. What a compaction wrote counts once it is complete.
    """
    last, compacted = spark.read.parquet(table_dir).agg(F.max("batch")).first()[0], _last_compaction(spark, table_dir)
    if compacted is None or last > compacted["upto"]:
        folder = run_dir(spark, "rows", f"{table_dir.rstrip('/')}_compacted")
        current_status(spark, table_dir).withColumn("batch", F.lit(last)).write.parquet(folder)
        (spark.createDataFrame([(last, folder)], "upto int, folder string").coalesce(1)
         .write.mode("append").parquet(f"{table_dir.rstrip('/')}_compacted/done"))
    return last


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def failure_events(events: DataFrame) -> DataFrame:
    """Failure events with lower-case request ids."""
    return (events.filter(F.col("status") == "Failed")
            .select(F.lower("request_id").alias("request_id"), "model_id", "table_name", "status_at",
                    "logged_at", "message"))


def _alert_writer(spark: SparkSession, table_dir: str):
    """Write the earliest failure of each request in the batch, and whether it raises the alert.

    The first batch with a failure of a request raises its alert; later ones can only correct
    its details. A replayed batch sees exactly the batches before it and rewrites its own folder, so
    an alert is raised once however often events are redelivered.
    """
    root = table_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        first = earliest_failure(batch)
        raised = F.lit(True)
        if _path_exists(spark, root):
            earlier = (spark.read.parquet(root).filter(F.col("batch") < batch_id)
                       .select("request_id", F.lit(True).alias("known")).distinct())
            first = first.join(earlier, "request_id", "left")
            raised = F.col("known").isNull()
        first.withColumn("raised", raised).drop("known").write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return write


def earliest_failure(failures: DataFrame) -> DataFrame:
    """Per request, its failure with the least status_at; ties by arrival, message, table and model."""
    order = ["status_at", "logged_at", "message", "table_name", "model_id"]
    return failures.groupBy("request_id").agg(F.min(F.struct(*order)).alias("f")).select("request_id", "f.*")


def run_alert_stream(spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     state_partitions: int | None = None):
    """Start the alert job; alerts are appended once per request into ``table_dir``."""
    writer = (failure_events(read_log_stream(spark, source_dir, schema, max_files_per_trigger))
              .writeStream.outputMode("append").foreachBatch(_alert_writer(spark, table_dir))
              .option("checkpointLocation", checkpoint_dir))
    return start_query(spark, writer, available_now, state_partitions)


def alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One alert per failed request, with the details of its earliest failure so far."""
    return earliest_failure(spark.read.parquet(table_dir)).select(
        "request_id", "model_id", "table_name", F.col("status_at").alias("failed_at"), "message")
