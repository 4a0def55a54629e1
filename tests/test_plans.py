"""Jobs that write: table upkeep, change requests, maintenance sequences and streams."""

from __future__ import annotations

import base64
import datetime as dt
import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from semlake.functions.ranking import row_number_by_group
from semlake.operators import refresh, semantic
from semlake.plans import current, maintenance, tables
from semlake.session import session_conf
from semlake.sources.tables import read_table
from semlake.streaming import refresh as refresh_stream
from tests.builders import T0, definitions as defs_df, envelope


def _db(spark, folder):
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}/db'")
    return name


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


# ---------------------------------------------------------------- table upkeep

def test_load_parquet_then_csv_and_refusals(spark, data_root, scratch_dir):
    items = read_table(spark, str(data_root / "sf0.001"), "catalog_items")
    # Odd rows made up for the test: padded names, empty and NULL text, quotes, commas, line breaks.
    odd = spark.createDataFrame([(1, 2, "  padded  ", "Report", None, ""), (3, 4, 'say "hi", then\nbye', "Lakehouse", 7, None)],
                                items.schema)
    items = items.unionByName(odd)
    items.coalesce(1).write.parquet(f"{scratch_dir}/pq")
    (items.coalesce(1).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch_dir}/csv"))
    pq_file = spark.read.parquet(f"{scratch_dir}/pq").inputFiles()[0]
    csv_file = spark.read.csv(f"{scratch_dir}/csv").inputFiles()[0]
    table = f"{_db(spark, scratch_dir)}.items"
    tables.load_table(spark, pq_file, table)
    loaded = tables.load_table(spark, csv_file, table, "Append")
    assert loaded.schema == items.schema
    # An empty CSV field loads as NULL, so the made-up empty description comes back NULL once.
    expected = Counter({k: 2 * v for k, v in _multiset(items).items()})
    expected[(1, 2, "  padded  ", "Report", None, "")] -= 1
    expected[(1, 2, "  padded  ", "Report", None, None)] += 1
    doubled = +expected
    assert _multiset(loaded) == doubled
    with pytest.raises(ValueError):
        tables.load_table(spark, pq_file, table, "Merge")
    with pytest.raises(ValueError):
        tables.load_table(spark, pq_file.replace(".parquet", ".json"), table)
    assert _multiset(spark.table(table)) == doubled


def test_compaction_keeps_rows_and_reduces_files(spark, data_root, scratch_dir):
    db = _db(spark, scratch_dir)
    log = read_table(spark, str(data_root / "sf0.01"), "refresh_log")
    log.repartition(50).write.format("parquet").option("path", f"{scratch_dir}/log").saveAsTable(f"{db}.log")
    before = _multiset(spark.table(f"{db}.log"))
    stats = tables.table_file_stats(spark, db).first()
    assert (stats.table_name, stats.file_count, stats.row_count) == ("log", 50, sum(before.values()))
    out = tables.compact_tables(spark, db).collect()
    assert len(out) == 1 and out[0].files_before == 50 and out[0].files_after < 50
    assert out[0].row_count == sum(before.values())
    assert _multiset(spark.table(f"{db}.log")) == before


def test_partition_refresh_touches_only_named_partitions(spark, scratch_dir):
    db = _db(spark, scratch_dir)
    rows = [(i, m, "Completed" if i % 2 else "Failed") for i in range(40) for m in (3, 5, 7) if i % 3 or m != 7]
    df = spark.createDataFrame(rows, "id int, status_month int, status string")
    table = f"{db}.events"
    df.write.format("parquet").partitionBy("status_month").option("path", f"{scratch_dir}/ev").saveAsTable(table)
    source = df.filter("status = 'Completed'").union(
        spark.createDataFrame([(99, 3, "Completed")], df.schema)).filter("status_month != 7")
    # The session's own overwrite mode must not widen the refresh to other partitions.
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        tables.refresh_partitions(spark, table, source, "status_month", [3, 7], f"{db}.refresh_requests")
    after = spark.table(table)
    assert _multiset(after.filter("status_month = 5")) == _multiset(df.filter("status_month = 5").select(after.columns))
    assert _multiset(after.filter("status_month = 3")) == _multiset(source.filter("status_month = 3")
                                                                    .select(after.columns))
    assert after.filter("status_month = 7").count() == 0
    log = spark.table(f"{db}.refresh_requests").collect()
    assert [r.status for r in sorted(log, key=lambda r: r.status_at)][-1] == "Completed"


# ---------------------------------------------------------------- change requests

REQ_SCHEMA = ("request_id long, requested_at timestamp, action string, workspace_id long, model_name string, "
              "table_name string, object_name string, expression string, report_name string, "
              "target_model_name string, compatibility_level int")


def _req(i, action, **kw):
    base = dict(model_name=None, table_name=None, object_name=None, expression=None, report_name=None,
                target_model_name=None, compatibility_level=None)
    base.update(kw)
    return (i, T0 + dt.timedelta(minutes=i), action, 1, base["model_name"], base["table_name"],
            base["object_name"], base["expression"], base["report_name"], base["target_model_name"],
            base["compatibility_level"])


def test_compaction_splits_a_large_partition(spark, scratch_dir):
    rows = spark.range(200_000, numPartitions=8).select(
        F.xxhash64("id").alias("value"), F.when(F.col("id") % 1000 == 0, "small").otherwise("large").alias("part"))
    table = f"compacted_{uuid.uuid4().hex[:12]}"
    rows.write.format("parquet").partitionBy("part").option("path", f"{scratch_dir}/table").saveAsTable(table)
    result = tables.compact_table(spark, table, target_file_bytes=500_000)
    files = spark.table(table).groupBy("part").agg(F.count_distinct("_metadata.file_path").alias("n"), F.count("*").alias("rows"))
    found = {r.part: (r.n, r.rows) for r in files.collect()}
    assert found["small"] == (1, 200) and found["large"][1] == 199_800
    assert 1 < found["large"][0] < 8 and result["row_count"] == 200_000


# ---------------------------------------------------------------- maintenance sequences

def test_frame_refreshes_exactly_the_listed_tables(spark, scratch_dir):
    fb = spark.createDataFrame([(1, "A", 1, T0), (1, "B", 2, T0), (2, "C", 4, T0)],
                               "model_id long, table_name string, fallback_reason_id int, captured_at timestamp")
    calls = []
    maintenance.frame_fallback_tables(spark, fb, lambda m, t: calls.append((m, t)), f"{scratch_dir}/log",
                                      labels_path=f"{scratch_dir}/labels")
    assert sorted(calls) == [(1, ["A"]), (2, ["C"])]
    log = spark.read.parquet(f"{scratch_dir}/log")
    assert log.filter("status = 'Completed'").count() == 2

    def failing(model_id, tables_):
        raise RuntimeError("boom")

    with pytest.raises(tables.RefreshFailed):
        maintenance.frame_fallback_tables(spark, fb, failing, f"{scratch_dir}/log2")
    assert spark.read.parquet(f"{scratch_dir}/log2").filter("status = 'Failed'").count() == 1


def test_warm_reads_each_table_once_after_refresh(spark, scratch_dir):
    dicts = spark.createDataFrame(
        [(1, "T", "a", "BASIC_DATA", False, True, 2.0), (1, "T", "b", "BASIC_DATA", False, True, 1.0),
         (1, "U", "c", "BASIC_DATA", False, False, 1.0), (1, "T", "a", "BASIC_DATA", False, True, 2.0)],
        "model_id long, dimension_name string, attribute_name string, column_type string, is_row_number boolean, "
        "is_resident boolean, temperature double").select(
            "*", F.lit("DBTYPE_I8").alias("datatype"), F.lit(10).cast("long").alias("dictionary_size"),
            F.lit(None).cast("timestamp").alias("last_accessed"))
    events = []
    data = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")

    def read(model_id, table):
        events.append(("read", model_id, table))
        return data

    snapshot, warmed = maintenance.warm_resident_columns(
        spark, dicts, lambda m, t: events.append(("refresh", m)), read, f"{scratch_dir}/log",
        f"{scratch_dir}/snapshot")
    assert events == [("refresh", 1), ("read", 1, "T")]
    assert sorted(warmed[0].columns) == ["a", "b"] and snapshot.count() == 2
    for df in warmed:
        df.unpersist()


# ---------------------------------------------------------------- streams

def _log_rows(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "refresh_log")


def _write_chunks(df, folder, order_col, chunks):
    ordered = df.withColumn("_k", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(1, chunks + 1):
        ordered.filter(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(f"{folder}/{i:03d}")


def test_status_stream_restarts_without_loss_or_double_count(spark, data_root, scratch_dir):
    log = _log_rows(spark, data_root)
    # First half of the arrivals, stop, then the rest from the same checkpoint.
    _write_chunks(log.filter(F.col("logged_at") < F.lit("2026-07-01")), f"{scratch_dir}/src", "logged_at", 2)
    args = (f"{scratch_dir}/src/*", log.schema, f"{scratch_dir}/table", f"{scratch_dir}/ck")
    refresh_stream.run_status_stream(spark, *args, state_partitions=4)
    rest = log.filter(F.col("logged_at") >= F.lit("2026-07-01")).union(log.limit(50))  # redelivered events
    _write_chunks(rest, f"{scratch_dir}/src2", "logged_at", 2)
    spark.read.parquet(f"{scratch_dir}/src2/*").write.mode("append").parquet(f"{scratch_dir}/src/999")
    refresh_stream.run_status_stream(spark, *args, state_partitions=4)
    got = refresh_stream.current_status(spark, f"{scratch_dir}/table")
    assert _multiset(got) == _multiset(refresh.request_status(log).select(got.columns))


def test_status_stream_keeps_its_state_on_disk(spark, scratch_dir):
    events = spark.range(20).selectExpr(
        "concat('R', id % 5) AS request_id", "1L AS model_id", "timestamp_seconds(id) AS status_at", "timestamp_seconds(id) AS logged_at",
        "'T' AS table_name", "'p' AS partition_name", "'full' AS refresh_type", "'InProgress' AS status", "'' AS message")
    events.write.parquet(f"{scratch_dir}/src/0")
    query = refresh_stream.run_status_stream(spark, f"{scratch_dir}/src/*", events.schema, f"{scratch_dir}/t", f"{scratch_dir}/ck", state_partitions=2)
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert states and all("rocksdbPutCount" in state["customMetrics"] for state in states)
    assert [r["event_count"] for r in refresh_stream.current_status(spark, f"{scratch_dir}/t").collect()] == [4] * 5


def test_alert_stream_emits_once_per_failed_request(spark, data_root, scratch_dir):
    log = _log_rows(spark, data_root)
    _write_chunks(log.union(log.filter("status = 'Failed'")), f"{scratch_dir}/src", "logged_at", 3)
    refresh_stream.run_alert_stream(spark, f"{scratch_dir}/src/*", log.schema, f"{scratch_dir}/alerts",
                                    f"{scratch_dir}/ck", state_partitions=4)
    alerts = refresh_stream.alerts(spark, f"{scratch_dir}/alerts")
    assert alerts.count() == alerts.select("request_id").distinct().count()
    assert _multiset(alerts) == _multiset(refresh.first_failures(log).select(alerts.columns))
    # Restart from the checkpoint with every failure delivered once more: no second alert.
    log.filter("status = 'Failed'").coalesce(1).write.parquet(f"{scratch_dir}/src/999")
    refresh_stream.run_alert_stream(spark, f"{scratch_dir}/src/*", log.schema, f"{scratch_dir}/alerts",
                                    f"{scratch_dir}/ck", state_partitions=4)
    again = refresh_stream.alerts(spark, f"{scratch_dir}/alerts")
    assert _multiset(again) == _multiset(refresh.first_failures(log).select(again.columns))


def test_definition_merge_is_order_and_split_independent(spark, data_root, scratch_dir):
    defs = read_table(spark, str(data_root / "sf0.01"), "item_definitions")
    expected = _multiset(current.merged_definitions(defs))
    for n, (order, name) in enumerate([("fetched_at", "a"), ("item_id", "b")]):
        _write_chunks(defs, f"{scratch_dir}/{name}", order, 3 + n)
        current.run_definition_merge(spark, f"{scratch_dir}/{name}/*", defs.schema, f"{scratch_dir}/{name}_t",
                                     f"{scratch_dir}/{name}_ck", state_partitions=4)
        assert _multiset(current.current_table(spark, f"{scratch_dir}/{name}_t")) == expected
    # Merging the same input again changes nothing.
    _write_chunks(defs, f"{scratch_dir}/a2", "fetched_at", 2)
    spark.read.parquet(f"{scratch_dir}/a2/*").write.parquet(f"{scratch_dir}/a/999")
    current.run_definition_merge(spark, f"{scratch_dir}/a/*", defs.schema, f"{scratch_dir}/a_t",
                                 f"{scratch_dir}/a_ck", state_partitions=4)
    assert _multiset(current.current_table(spark, f"{scratch_dir}/a_t")) == expected


def test_definition_merge_moves_payloads_once(spark):
    later = T0 + dt.timedelta(hours=1)
    defs = defs_df(spark, [envelope(1, "Report", "{}", "old"), envelope(1, "Report", "{}", "new", fetched_at=later),
                           envelope(1, "Report", "{}", "no time", fetched_at=None), envelope(None, "Report", "{}", "no item")])
    # Without broadcasts, as for a large table.
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = current.merged_definitions(defs)
        assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.item_id, r.display_name, r.fetched_at) for r in merged.collect()] == [(1, "new", later)]


# ---------------------------------------------------------------- building blocks

def test_row_number_by_group_matches_window_with_a_hot_group(spark):
    rows = [(0 if i % 3 else i % 7, float(i % 11), f"n{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, v double, name string")
    order = [F.col("v").desc(), F.col("name").asc()]
    got = row_number_by_group(df, ["g"], order, num_partitions=8)
    want = df.withColumn("row_number", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert _multiset(got.select(*want.columns)) == _multiset(want)
    # The hot group (key 0, two thirds of the rows) is spread over several partitions.
    from semlake.functions.ranking import positioned
    spread = positioned(df, ["g"], order, num_partitions=8).filter("g = 0").select("_pid").distinct().count()
    assert spread > 1


def test_measure_groups_sum_to_total_and_path_errors(spark, data_root):
    from semlake import jobs

    d = str(data_root / "sf0.01")
    by_group = jobs.evaluate_measure(spark, d).agg(F.sum("revenue")).first()[0]
    total = jobs.summarize_total(spark, d).first()[0]
    assert by_group == total
    model = jobs.star_model(spark, d)
    with pytest.raises(ValueError):
        semantic.evaluate_measure(model, "revenue", ["supplier[s_name]"])
    model.relationships.append(semantic.Relationship("lineitem", "l_orderkey", "customer", "c_custkey"))
    with pytest.raises(ValueError):
        semantic.evaluate_measure(model, "revenue", ["nation[n_name]"])


def test_refresh_types(spark, scratch_dir):
    db = _db(spark, scratch_dir)
    src = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    spark.createDataFrame([(9, "old")], src.schema).write.format("parquet") \
        .option("path", f"{scratch_dir}/t").saveAsTable(f"{db}.t")
    log = f"{db}.log"
    tables.refresh_tables(spark, {f"{db}.t": src, f"{db}.new": src}, log, refresh_type="automatic")
    assert spark.table(f"{db}.t").count() == 1 and spark.table(f"{db}.new").count() == 2
    tables.refresh_tables(spark, {f"{db}.t": src}, log, refresh_type="calculate", derived=set())
    assert spark.table(f"{db}.t").count() == 1
    tables.refresh_tables(spark, {f"{db}.t": src}, log, refresh_type="full")
    assert sorted(r.id for r in spark.table(f"{db}.t").collect()) == [1, 2]
    tables.refresh_tables(spark, {f"{db}.t": src}, log, refresh_type="clearValues")
    assert spark.table(f"{db}.t").count() == 0 and spark.table(f"{db}.t").columns == ["id", "v"]
    with pytest.raises(ValueError):
        tables.refresh_tables(spark, {f"{db}.t": src}, log, refresh_type="sometimes")
    statuses = [r.status for r in spark.table(log).collect()]
    assert statuses.count("Completed") == 4


def test_several_measures_in_one_pass(spark, data_root):
    from semlake import jobs

    d = str(data_root / "sf0.01")
    model = jobs.star_model(spark, d)
    model.measures["lines"] = semantic.Measure("lineitem", lambda: F.lit(1), "count")
    model.measures["orders"] = semantic.Measure("lineitem", lambda: F.col("l_orderkey"), "count_distinct")
    model.measures["revenue_per_line"] = semantic.Ratio("revenue", "lines")
    out = semantic.evaluate_measures(model, ["revenue", "lines", "orders", "revenue_per_line"],
                                     ["region[r_name]"], names=["region_name"])
    li = read_table(spark, d, "lineitem")
    assert out.agg(F.sum("lines")).first()[0] == li.count()
    by_region = {r.region_name: r for r in out.collect()}
    joined = (li.join(read_table(spark, d, "orders"), li.l_orderkey == F.col("o_orderkey"), "left")
              .join(read_table(spark, d, "customer"), F.col("o_custkey") == F.col("c_custkey"), "left")
              .join(read_table(spark, d, "nation"), F.col("c_nationkey") == F.col("n_nationkey"), "left")
              .join(read_table(spark, d, "region"), F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    expected = {r.r_name: r for r in joined.groupBy("r_name").agg(
        F.count_distinct("l_orderkey").alias("orders"), F.count(F.lit(1)).alias("lines")).collect()}
    for region, r in by_region.items():
        assert (r.orders, r.lines) == (expected[region].orders, expected[region].lines)
        assert abs(float(r.revenue_per_line) - float(r.revenue) / r.lines) < 1e-6
    single = semantic.evaluate_measure(model, "revenue", ["region[r_name]"], names=["region_name"]).collect()
    assert {r.region_name: r.revenue for r in single} == {k: v.revenue for k, v in by_region.items()}
