"""Refresh history: current status of refresh requests and rollups over them.

The refresh log is a stream of status events. Events arrive late and some
are delivered twice; request ids may differ in letter case. The status of a
request is taken from its latest event by ``status_at``, ties broken by
``logged_at`` and then by status rank -- never by arrival alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semlake.functions.events import running_total, with_latest
from semlake.functions.expressions import utc_wall_clock

# Status values in tie-break order, lowest first.
STATUS_ORDER = ["NotStarted", "InProgress", "Unknown", "Cancelled", "Failed", "Completed"]

UNFINISHED = ["NotStarted", "InProgress"]

EVENT_COLUMNS = ["request_id", "model_id", "status_at", "logged_at", "table_name", "partition_name",
                 "refresh_type", "status", "message"]


def status_rank(status: Column) -> Column:
    """Position of a status in the tie-break order (0 for unknown)."""
    return F.coalesce(F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), status), F.lit(0))


def distinct_events(log: DataFrame) -> DataFrame:
    """Events with lower-case request ids, exact repeats once.

    The de-duplication is a partial (map-side) aggregation, so an event
    delivered very many times is collapsed before any shuffle; per-request
    aggregation then shuffles only distinct events.
    """
    return log.select(F.lower("request_id").alias("request_id"), *EVENT_COLUMNS[1:]).distinct()


def event_order_key() -> Column:
    """Ordering of events within a request: status_at, then logged_at, then status rank.

    Remaining columns break full ties so the choice is deterministic (NULL lowest).
    """
    return F.struct("status_at", "logged_at", status_rank(F.col("status")).alias("rank"),
                    "message", "table_name", "partition_name", "model_id", "refresh_type")


def request_status(log: DataFrame) -> DataFrame:
    """One row per request with its current status and first/last status times."""
    events = distinct_events(log)
    latest = F.struct("model_id", "refresh_type", "table_name", "partition_name", "status", "message")
    return (events.groupBy("request_id")
            .agg(F.max_by(latest, event_order_key()).alias("l"),
                 F.min("status_at").alias("first_status_at"),
                 F.max("status_at").alias("last_status_at"),
                 F.count(F.lit(1)).alias("event_count"))
            .select("request_id", "l.model_id", "l.refresh_type", "l.table_name", "l.partition_name",
                    "l.status", "l.message", "first_status_at", "last_status_at", "event_count"))


def failure_summary(status: DataFrame) -> DataFrame:
    """Per model and month of first status: requests completed, failed, unfinished."""
    month = F.trunc(utc_wall_clock(F.col("first_status_at")).cast("date"), "month")
    return (status.groupBy("model_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status") == "Completed", 1)).alias("completed"),
                 F.count(F.when(F.col("status") == "Failed", 1)).alias("failed"),
                 F.count(F.when(F.col("status").isin(UNFINISHED), 1)).alias("unfinished"))
            .withColumn("failure_rate", (F.col("failed") / F.col("requests")).cast("double")))


def duration_percentiles(status: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of completed request durations per model.

    ``percentile_approx`` keeps a bounded sketch per model with rank error
    about 1/accuracy, merged map-side, so a model with most requests is fine.
    """
    seconds = (F.unix_micros("last_status_at") - F.unix_micros("first_status_at")) / F.lit(1_000_000.0)
    done = status.filter(F.col("status") == "Completed").select("model_id", seconds.alias("d"))
    return (done.groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("completed_requests"),
                 F.percentile_approx("d", [0.5, 0.95], accuracy).alias("p"))
            .select("model_id", "completed_requests", F.get(F.col("p"), 0).alias("p50_seconds"),
                    F.get(F.col("p"), 1).alias("p95_seconds")))


def first_failures(log: DataFrame) -> DataFrame:
    """One alert per request that has a failure event: its earliest failure."""
    failed = distinct_events(log).filter(F.col("status") == "Failed")
    key = F.struct("status_at", "logged_at", "message", "table_name", "model_id")
    return (failed.groupBy("request_id")
            .agg(F.min_by(F.struct("model_id", "table_name", "status_at", "message"), key).alias("f"))
            .select("request_id", "f.model_id", "f.table_name", F.col("f.status_at").alias("failed_at"),
                    "f.message"))


#: Refreshes that load data.
LOADING_TYPES = ("full", "automatic", "dataOnly")


def table_freshness(partitions: DataFrame, status: DataFrame) -> DataFrame:
    """Per model table, when the stalest of its partitions was last loaded.

    A completed load of a whole model or table counts for all of its partitions.
    """
    loads = (status.filter((F.col("status") == "Completed") & F.col("refresh_type").isin(*LOADING_TYPES))
             .groupBy("model_id", "table_name", F.when(F.col("table_name").isNotNull(), F.col("partition_name")).alias("partition_name"))
             .agg(F.max("last_status_at").alias("loaded_at")))
    whole = loads.filter("table_name is null").select("model_id", F.col("loaded_at").alias("by_model"))
    tables = loads.filter("table_name is not null and partition_name is null").select("model_id", "table_name", F.col("loaded_at").alias("by_table"))
    single = loads.filter("partition_name is not null").withColumnRenamed("loaded_at", "by_partition")
    rows = (partitions.select("model_id", "table_name", "partition_name").join(whole, "model_id", "left")
            .join(tables, ["model_id", "table_name"], "left").join(single, ["model_id", "table_name", "partition_name"], "left")
            .withColumn("loaded_at", F.greatest("by_model", "by_table", "by_partition")))
    never = F.count(F.when(F.col("loaded_at").isNull(), 1))
    return rows.groupBy("model_id", "table_name").agg(
        F.count("*").alias("partition_count"), never.alias("never_loaded"),
        F.when(never == 0, F.min("loaded_at")).alias("loaded_at"))


def arrival_lag(log: DataFrame, late_after_seconds: int = 3600, accuracy: int = 10000) -> DataFrame:
    """Per model: how late refresh events arrive (logged_at - status_at), for sizing stream state.

    Columns: model_id, events (distinct), p50_lag_seconds, p95_lag_seconds,
    max_lag_seconds, late_events (lag above ``late_after_seconds``).
    """
    lag = (F.unix_micros("logged_at") - F.unix_micros("status_at")) / F.lit(1_000_000.0)
    events = distinct_events(log).select("model_id", lag.alias("lag"))
    return (events.groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.percentile_approx("lag", [0.5, 0.95], accuracy).alias("p"),
                 F.max("lag").alias("max_lag_seconds"),
                 F.count(F.when(F.col("lag") > late_after_seconds, 1)).alias("late_events"))
            .select("model_id", "events", F.get(F.col("p"), 0).alias("p50_lag_seconds"),
                    F.get(F.col("p"), 1).alias("p95_lag_seconds"), "max_lag_seconds", "late_events"))


def fallback_after_refresh(fallback: DataFrame, status: DataFrame, framing_reasons: list[int]) -> DataFrame:
    """For every fallback capture, the refresh that came before it, and whether it helped.

    A refresh of a whole model covers all of its tables. ``helped`` is NULL unless the table needed framing just before the refresh.
    """
    captures = (fallback.groupBy("model_id", "table_name", "captured_at").agg(F.max("fallback_reason_id").alias("fallback_reason_id"))
                .withColumn("needs_framing", F.coalesce(F.col("fallback_reason_id").isin(framing_reasons), F.lit(False))))
    done = status.filter((F.col("status") == "Completed") & F.col("refresh_type").isin("full", "automatic", "dataOnly")
                         & F.col("partition_name").isNull())

    def facts(keys: list[str]) -> DataFrame:
        ends = done.filter(F.col("table_name").isNotNull() if "table_name" in keys else F.col("table_name").isNull())
        return (ends.groupBy(*keys, F.col("last_status_at").alias("at")).agg(F.min("request_id").alias("request_id"))
                .select(*keys, F.struct("at", "request_id").alias("fact")))

    table = ["model_id", "table_name"]
    found = with_latest(captures, "captured_at", facts(["model_id"]), ["model_id"], "_model")
    found = with_latest(found, "captured_at", facts(table), table, "_table")
    last = F.greatest("_model.at", "_table.at")
    request = F.least(*[F.when(F.col(f"{side}.at") == last, F.col(f"{side}.request_id")) for side in ("_model", "_table")])
    found = found.select(*captures.columns, request.alias("request_id"), last.alias("refreshed_at"),
                         F.timestamp_micros(F.unix_micros(last) - 1).alias("_before"))
    states = captures.select(*table, F.struct(F.col("captured_at").alias("at"), "needs_framing").alias("fact"))
    found = with_latest(found, "_before", states, table, "_state")
    helped = F.when(F.col("_before").isNotNull() & F.col("_state.needs_framing"), ~F.col("needs_framing"))
    return found.withColumn("helped", helped).drop("_before", "_state")


def peak_refresh_load(status: DataFrame, items: DataFrame, capacities: DataFrame) -> DataFrame:
    """Per capacity, the most requests that ran at the same time, the first such moment, and how many models they were for.

    ``capacities`` names the capacity of each workspace. A request runs up to, but not including, its last status.
    """
    models = items.filter("item_type = 'SemanticModel'").select(F.col("item_id").alias("model_id"), "workspace_id").distinct()
    requests = (status.filter("first_status_at < last_status_at").join(models, "model_id").join(capacities, "workspace_id")
                .select("capacity_id", "model_id", F.col("first_status_at").alias("start"), F.col("last_status_at").alias("end")))
    changes = requests.select("capacity_id", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    running = running_total(changes, "at", "change", ["capacity_id"], "running")
    peaks = (running.groupBy("capacity_id").agg(F.max(F.struct("running", (-F.unix_micros("at")).alias("earliest"))).alias("peak"))
             .select("capacity_id", F.col("peak.running").alias("peak_refreshes"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at")))
    then = (F.col("start") <= F.col("peak_at")) & (F.col("end") > F.col("peak_at"))
    return (requests.join(peaks, "capacity_id").groupBy("capacity_id", "peak_refreshes", "peak_at")
            .agg(F.count("*").alias("request_count"), F.count_distinct(F.when(then, F.col("model_id"))).alias("peak_models"))
            .select("capacity_id", "request_count", "peak_refreshes", "peak_at", "peak_models"))
