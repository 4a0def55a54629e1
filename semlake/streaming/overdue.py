"""Alerts for refresh requests that don't end in time, raised while their status events stream in.

Events arrive late, in any order and repeatedly, so no event may be dropped and no watermark can tell when a
request is complete. Each micro-batch writes what it says about its requests (first and final status times), and all
batches together give the truth. The latest status time seen anywhere is the clock: a deadline passes
without another event of that request. Every batch then writes the alerts that it changed. Both go to a folder per
micro-batch, overwritten on replay, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semlake.operators.refresh import EVENT_COLUMNS, event_order_key
from semlake.streaming.refresh import read_log_stream, start_query

FINAL = ["Completed", "Failed", "Cancelled"]
MINUTES_ALLOWED = 20
ALERT = ["model_id", "started_at", "ended_at", "state"]


def request_times(events: DataFrame) -> DataFrame:
    """First status, first final status and latest event of each request; results of several batches merge the same way."""
    events = events.select(F.lower("request_id").alias("request_id"), *EVENT_COLUMNS[1:])
    return events.groupBy("request_id").agg(
        F.min("status_at").alias("started_at"), F.min(F.when(F.col("status").isin(FINAL), F.col("status_at"))).alias("ended_at"),
        F.max("status_at").alias("last_at"), F.max(F.struct(event_order_key().alias("key"), "model_id")).alias("latest"))


def judged_requests(times: DataFrame) -> DataFrame:
    """Every request with its ``state``: 'overdue', 'withdrawn' (it ended after its deadline), or NULL (no alert)."""
    merged = times.groupBy("request_id").agg(F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at"),
                                             F.max("latest").alias("latest"))
    clock = times.agg(F.max(F.unix_micros("last_at"))).first()[0]
    deadline = F.col("started_at") + F.expr(f"INTERVAL {MINUTES_ALLOWED} MINUTES")
    late = (F.unix_micros(deadline) < F.lit(clock)) & (F.col("ended_at").isNull() | (F.col("ended_at") > deadline))
    state = F.when(late, F.when(F.col("ended_at").isNull(), "overdue").otherwise("withdrawn"))
    return merged.select("request_id", "latest.model_id", "started_at", "ended_at", state.alias("state"))


def _latest_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("request_id").agg(F.max_by(F.struct(ALERT), "batch").alias("alert"))


def run_overdue_stream(spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True, state_partitions: int | None = None):
    """Follow the refresh log in ``source_dir``; ``table_dir`` gets ``requests`` and ``alerts``, a folder for each micro-batch."""
    requests, alerts = f"{table_dir.rstrip('/')}/requests", f"{table_dir.rstrip('/')}/alerts"

    def write(events: DataFrame, batch_id: int) -> None:
        request_times(events).write.mode("overwrite").parquet(f"{requests}/batch={batch_id}")
        judged = judged_requests(spark.read.parquet(requests).filter(F.col("batch") <= batch_id))
        now = judged.select("request_id", F.struct(ALERT).alias("now"))
        if batch_id:
            known = _latest_alerts(spark.read.parquet(alerts).filter(F.col("batch") < batch_id))
            now = now.join(known, "request_id", "left")
        else:
            now = now.withColumn("alert", F.lit(None).cast(now.schema["now"].dataType))
        changed = F.when(F.col("alert").isNull(), F.col("now.state").isNotNull()).otherwise(~F.col("now").eqNullSafe(F.col("alert")))
        now.filter(changed).select("request_id", "now.*").write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")

    writer = (read_log_stream(spark, source_dir, schema, max_files_per_trigger).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return start_query(spark, writer, available_now, state_partitions)


def overdue_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per request that didn't end in time; ``withdrawn`` if it has ended since."""
    latest = _latest_alerts(spark.read.parquet(f"{table_dir.rstrip('/')}/alerts")).select("request_id", "alert.*")
    return latest.filter("state IS NOT NULL").select("request_id", "model_id", "started_at", "ended_at",
                                                     (F.col("state") == "withdrawn").alias("withdrawn"))
