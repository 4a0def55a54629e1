"""Refreshing, statistics and alerts that only follow what changed. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from semlake.streaming import overdue
from semlake.streaming import refresh as status
from tests.builders import T0

ROWS = "model_id long, source_table string, partition_name string, cells array<struct<name:string,value:string>>"


def _content(df) -> Counter:
    return Counter((r["model_id"], r["source_table"], r["partition_name"], tuple(map(tuple, r["cells"]))) for r in df.collect())


def test_overdue_alerts_in_any_order(spark, scratch_dir):
    schema = ("request_id string, model_id long, status_at timestamp, logged_at timestamp, table_name string, partition_name string, "
              "refresh_type string, status string, message string")
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    event = lambda request, minutes, status, model=1: (request, model, at(minutes), at(minutes), None, None, "full", status, None)
    batches = [
        [event("In-Time", 0, "InProgress"), event("never", 0, "NotStarted"), event("late", 5, "InProgress"), event("hidden", 0, "InProgress")],
        [event("other", 22, "InProgress"), event("IN-TIME", 20, "Completed")],  # the clock passes two deadlines
        [event("hidden", 19, "Failed"), event("late", 40, "Completed", 2), event("late", 40, "Completed", 2)],
    ]
    states = []
    for i, batch in enumerate(batches):  # each run is a restart from the checkpoint
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{scratch_dir}/source/{i}")
        overdue.run_overdue_stream(spark, f"{scratch_dir}/source/*", spark.createDataFrame([], schema).schema, f"{scratch_dir}/t", f"{scratch_dir}/c")
        states.append({r["request_id"]: r["withdrawn"] for r in overdue.overdue_alerts(spark, f"{scratch_dir}/t").collect()})
    assert states == [{}, {"never": False, "hidden": False}, {"never": False, "late": True}]
    raised = spark.read.parquet(f"{scratch_dir}/t/alerts").filter("request_id = 'never'").count()
    final = {tuple(r) for r in overdue.overdue_alerts(spark, f"{scratch_dir}/t").collect()}
    assert raised == 1 and final == {("never", 1, at(0), None, False), ("late", 2, at(5), at(40), True)}
    events = spark.createDataFrame([e for batch in batches[::-1] for e in batch[::-1]], schema)
    judged = overdue.judged_requests(overdue.request_times(events)).filter("state IS NOT NULL")
    assert {r["request_id"] for r in judged.collect()} == {"never", "late"}


def test_compacted_status_stays_the_same(spark, scratch_dir):
    table = f"{scratch_dir}/status"
    kind = ("request_id string, model_id long, refresh_type string, table_name string, partition_name string, status string, message string, "
            "first_status_at timestamp, last_status_at timestamp, event_count long")
    row = lambda request, state: (request, 1, "full", None, None, state, None, T0, T0, 1)
    batches = [[row("a", "InProgress"), row("b", "Failed")], [row("a", "Completed")], [row("c", "InProgress"), row("b", "Completed")]]
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, kind).coalesce(1).write.parquet(f"{table}/batch={number}")
        before = sorted(map(str, status.current_status(spark, table).collect()))
        assert status.compact_status(spark, table) == status.compact_status(spark, table) == number
        after = status.current_status(spark, table)
        assert sorted(map(str, after.collect())) == before
    assert "(batch#" in (plan := after._jdf.queryExecution().executedPlan().toString()) and "> 2)]" in plan.split("PartitionFilters")[1]
    assert {(r["request_id"], r["status"]) for r in after.collect()} == {("a", "Completed"), ("b", "Completed"), ("c", "InProgress")}
