"""Documents, tables and names that are unusual but valid. All contents are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from semlake.functions.json import is_json, parse_json
from semlake.operators import catalog, estate, reports
from semlake.operators.refresh import request_status, table_freshness
from semlake.plans import tables
from semlake.session import build_session
from semlake.sources.definitions import current_models, current_reports
from semlake.streaming import refresh as stream
from tests import builders as b

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def database(spark, scratch_dir):
    name = "odd_" + scratch_dir.rsplit("-", 1)[-1].lower().replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/db'")
    return name


def test_any_single_json_value_is_json(spark):
    texts = {'{"a":1,"a":2}': True, "[1]": True, "7": True, "null": True, ' {"a": [1, {"b": "]"}]} ': True,
             '{"a":1': False, "plain words": False, '{"a":1} x': False, "{},{}": False, "": False, " ": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json("t").alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in rows} == texts
    long = spark.range(1).select(F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), 40_000_000), F.lit('"}')).alias("t"))
    row = long.select(is_json("t").alias("ok"), F.length(parse_json("t", "a string")["a"]).alias("n")).first()
    assert tuple(row) == (True, 40_000_000)


def test_report_with_a_repeated_key_keeps_its_pages(spark):
    text = '{"id": 1, "id": 2, "sections": [{"name": "s1", "displayName": "Page"}]}'
    defs = b.definitions(spark, [b.envelope(1, "Report", None, raw_payload=b.b64(text))])
    assert reports.report_pages(current_reports(defs)).count() == 1


def test_only_chosen_definitions_are_decoded(spark):
    """The decode stands above the last aggregation, and occurs once."""
    defs = b.definitions(spark, [b.envelope(1, "SemanticModel", {"name": "m", "model": {}})])
    plan = catalog.list_models(current_models(defs))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_to_binary") + plan.count("tobinary") + plan.lower().count("unbase64") <= 2
    assert plan.index("base64") < plan.index("Aggregate")


def test_overwrites_leave_no_old_partitions(spark, database):
    assert "spark.sql.sources.partitionOverwriteMode" not in build_session.__globals__["DEFAULT_CONF"]
    table = f"{database}.t"
    old = spark.range(100).select("id", (F.col("id") % 4).alias("part"))
    old.write.partitionBy("part").saveAsTable(table)
    tables.refresh_tables(spark, {table: old.filter("part < 2")}, f"{database}.log")
    assert spark.table(table).count() == 50
    tables.refresh_tables(spark, {table: old}, f"{database}.log", refresh_type="clearValues")
    assert spark.table(table).count() == 0


def test_emptied_partitions_with_dates_and_quotes(spark, database):
    for name, values in (("d", [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]), ("s", ["it's", "a\\b"])):
        table = f"{database}.{name}"
        rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, part " + ("date" if name == "d" else "string"))
        rows.write.partitionBy("part").saveAsTable(table)
        tables.refresh_partitions(spark, table, rows.filter("id > 5"), "part", values[:1], f"{database}.log")
        assert [r["id"] for r in spark.table(table).collect()] == [1]


def test_csv_values_load_unchanged_and_messages_whole(spark, database, scratch_dir):
    (path := f"{scratch_dir}/x.csv", open(path, "w").write("code,n\n007,1.50\n"))
    assert tuple(tables.load_table(spark, path, f"{database}.codes").first()) == ("007", "1.50")
    tables.log_refresh(spark, f"{database}.log", "r", 1, "Failed", message="m" * 5000)
    assert len(spark.table(f"{database}.log").first()["message"]) == 5000


def test_earlier_failure_in_a_later_batch_corrects_the_alert(spark, scratch_dir):
    schema = ("request_id string, model_id long, status_at timestamp, logged_at timestamp, table_name string, "
              "partition_name string, refresh_type string, status string, message string")
    for number, minutes in enumerate((5, 1, 9)):
        at = T0 + dt.timedelta(minutes=minutes)
        rows = [("R", 1, at, T0 + dt.timedelta(hours=number), None, None, "full", "Failed", f"after {minutes}")]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/in/{number}")
        stream.run_alert_stream(spark, f"{scratch_dir}/in/*", spark.createDataFrame([], schema).schema,
                                f"{scratch_dir}/alerts", f"{scratch_dir}/state")  # starts again each time
    assert [(r["request_id"], r["message"]) for r in stream.alerts(spark, f"{scratch_dir}/alerts").collect()] == [("r", "after 1")]
    assert spark.read.parquet(f"{scratch_dir}/alerts").filter("raised").count() == 1


def test_null_slots_and_decimal_interaction_types(spark):
    visual = {"name": "v", "singleVisual": {
        "projections": {"Y": None, "Values": [{"queryRef": "T.c", "active": True}]},
        "prototypeQuery": {"From": [{"Name": "t", "Entity": "T"}],
                           "Select": [{"Column": {"Expression": {"SourceRef": {"Source": "t"}}, "Property": "c"}, "Name": "T.c"}]}}}
    section = b.section("s", [b.container(visual)], config={"relationships": [{"source": "a", "target": "b", "type": 1.0}]})
    parsed = current_reports(b.definitions(spark, [b.envelope(1, "Report", b.report([section]))]))
    used = reports.visual_objects(parsed).first()
    assert (used["data_point_location"], used["active"]) == ("Values", True)
    assert reports.visual_interactions(parsed).first()["type_id"] == 1


def test_names_lead_back_to_ids(spark):
    log = spark.createDataFrame([(1,), (1,), (2,), (9,)], "model_id long")
    items = spark.createDataFrame([(1, 10, "M", "SemanticModel"), (1, 10, "M", "SemanticModel"), (2, 11, "N", "SemanticModel")],
                                  "item_id long, workspace_id long, display_name string, item_type string")
    spaces = spark.createDataFrame([(10, "W"), (5, "W"), (11, None)], "workspace_id long, workspace_name string")
    rows = sorted(map(tuple, estate.resolve_names(log, items, spaces).collect()))
    assert rows == [(1, "M", 10, "W", 2, 5), (2, "N", 11, None, 0, None), (9, None, None, None, 0, None)]


def test_freshness_follows_the_stalest_partition(spark):
    parts = spark.createDataFrame([(1, "A", "p"), (1, "A", "q"), (1, "B", "p"), (2, "A", "p")], "model_id long, table_name string, partition_name string")
    at = lambda h: T0 + dt.timedelta(hours=h)
    events = [("a", 1, "A", None, at(1)), ("b", 1, "A", "q", at(2)), ("c", 1, None, None, at(0))]
    log = spark.createDataFrame([(r, m, h, h, t, p, "full", "Completed", None) for r, m, t, p, h in events], tables.REFRESH_LOG_SCHEMA)
    rows = {(r[0], r[1]): tuple(r)[2:] for r in table_freshness(parts, request_status(log)).select(
        "model_id", "table_name", "partition_count", "never_loaded", F.unix_seconds("loaded_at")).collect()}
    seconds = int(T0.timestamp())
    assert rows == {(1, "A"): (2, 0, seconds + 3600), (1, "B"): (1, 0, seconds), (2, "A"): (1, 1, None)}
