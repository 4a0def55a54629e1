"""Reloading model tables: types, refused rows, complete replacement, log and warming."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from semlake import jobs
from semlake.sources.tables import read_table
from semlake.plans import model_refresh
from semlake.plans.tables import RefreshFailed

COLUMNS = [("n", "int64"), ("d", "double"), ("m", "decimal"), ("b", "boolean"), ("t", "dateTime"), ("s", "string")]
FULL = [("n", "-12"), ("d", "7250.5"), ("m", "90.53"), ("b", "true"), ("t", "2026-09-07T17:00:00Z"), ("s", " x"), ("Other", "1")]
SOURCE = "model_id long, source_table string, partition_name string, cells array<struct<name string, value string>>"


@pytest.fixture()
def models(spark):
    table = lambda name: (name, COLUMNS, [(f"{name}-1", f"SELECT * FROM dbo.{name}"), (f"{name}-2", f"SELECT * FROM dbo.{name}")])
    kind = ("model_id long, doc struct<model: struct<tables: array<struct<name: string, "
            "columns: array<struct<name: string, dataType: string>>, partitions: array<struct<name: string, query: string>>>>>>")
    return spark.createDataFrame([(1, (([table("A"), table("B")],),)), (2, (([table("A")],),))], kind)


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SOURCE)


def test_refresh_types_values_and_sets_bad_rows_aside(spark, models, scratch_dir):
    rows = _rows(spark, (1, "dbo.A", "A-1", FULL), (1, "dbo.A", "A-1", FULL), (1, "dbo.A", "A-1", [("n", None)]),
                 (1, "dbo.A", "A-1", [("n", "1.5"), ("b", "True")]), (1, "dbo.A", "A-1", [("n", "99999999999999999999")]),
                 (1, "dbo.A", "A-1", [("n", "1\n")]), (1, "dbo.B", "A-1", FULL), (3, "dbo.A", "A-1", FULL))
    counts = {tuple(r)[:3]: tuple(r)[3:] for r in model_refresh.refresh_models(spark, models, rows, scratch_dir).collect()}
    assert counts == {(1, "A", "A-1"): (3, 3), (1, "A", "A-2"): (0, 0), (1, "B", "B-1"): (0, 0), (1, "B", "B-2"): (0, 0),
                      (2, "A", "A-1"): (0, 0), (2, "A", "A-2"): (0, 0)}
    table = model_refresh.model_table(spark, models, scratch_dir, 1, "A").withColumn("t", F.unix_seconds("t")).collect()
    at = int(datetime.fromisoformat("2026-09-07T17:00:00+00:00").timestamp())
    assert sorted(map(tuple, table), key=str) == sorted([(-12, 7250.5, Decimal("90.53"), True, at, " x")] * 2 + [(None,) * 6], key=str)
    reasons = spark.read.parquet(f"{scratch_dir}/rows").filter("status = 'rejected'").select("reason").collect()
    assert "n: 1.5 is no int64; b: True is no boolean" in {r.reason for r in reasons}


def test_refresh_replaces_the_whole_table_and_no_other(spark, models, scratch_dir):
    first = _rows(spark, (1, "dbo.A", "A-1", FULL), (1, "dbo.A", "A-2", FULL), (1, "dbo.B", "B-1", FULL))
    model_refresh.refresh_models(spark, models, first, scratch_dir)
    only = spark.createDataFrame([(1, "A")], "model_id long, table_name string")
    model_refresh.refresh_models(spark, models, _rows(spark, (1, "dbo.A", "A-2", [("n", "5")])), scratch_dir, only)
    assert [r.n for r in model_refresh.model_table(spark, models, scratch_dir, 1, "A").collect()] == [5]
    assert model_refresh.model_table(spark, models, scratch_dir, 1, "B").count() == 1
    model_refresh.refresh_models(spark, models, _rows(spark), scratch_dir, only)
    assert model_refresh.model_table(spark, models, scratch_dir, 1, "A").count() == 0
    log = spark.read.parquet(f"{scratch_dir}/refresh_log").groupBy("model_id", "status").count().collect()
    assert {tuple(r) for r in log} == {(1, "InProgress", 3), (1, "Completed", 3), (2, "InProgress", 1), (2, "Completed", 1)}


def test_failed_refresh_raises_and_keeps_the_tables(spark, models, scratch_dir):
    good = _rows(spark, (1, "dbo.A", "A-1", FULL))
    model_refresh.refresh_models(spark, models, good, scratch_dir)
    failing = good.withColumn("source_table", F.when(F.length("source_table") > 0, F.raise_error(F.lit("source is gone")))
                              .otherwise(F.col("source_table")))
    with pytest.raises(RefreshFailed, match="source is gone"):
        model_refresh.refresh_models(spark, models, failing, scratch_dir)
    assert model_refresh.model_table(spark, models, scratch_dir, 1, "A").count() == 1
    failed = spark.read.parquet(f"{scratch_dir}/refresh_log").filter("status = 'Failed'")
    assert {r.model_id for r in failed.collect()} == {1, 2}


def test_a_bad_model_does_not_stop_the_others(spark, models, scratch_dir):
    one = lambda *columns: (([("A", list(columns), [("A-1", "SELECT * FROM dbo.A")])],),)
    bad = spark.createDataFrame([(7, one(("n", "int64"), ("n", "string"))), (8, one((None, "string"), ("n", "string")))], models.schema)
    source = _rows(spark, *[(i, "dbo.A", "A-1", [("n", "1")]) for i in (1, 7, 8)])
    found = model_refresh.refresh_models(spark, models.unionByName(bad), source, scratch_dir).collect()
    assert {r.model_id for r in found} == {1, 2} and sum(r.loaded_rows for r in found) == 1
    log = spark.read.parquet(f"{scratch_dir}/refresh_log").filter("status = 'Failed'").select("model_id", "message").collect()
    assert {tuple(r) for r in log} == {(7, "A declares twice: n"), (8, "A has a column without a name")}


def test_warming_keeps_only_listed_columns(spark, models, scratch_dir):
    model_refresh.refresh_models(spark, models, _rows(spark, (1, "dbo.A", "A-1", FULL), (1, "dbo.B", "B-1", FULL)), scratch_dir)
    columns = spark.createDataFrame([(1, "A", "n"), (1, "A", "s"), (1, "A", "gone")], "model_id long, table_name string, column_name string")
    kept = model_refresh.warm_columns(spark, columns, scratch_dir)
    assert kept.storageLevel.useMemory
    assert [(r.table_name, r.names) for r in kept.select("table_name", F.array_sort(F.map_keys("cells")).alias("names")).collect()] == [("A", ["n", "s"])]
    again = model_refresh.warm_columns(spark, columns.limit(1), scratch_dir)
    assert again.storageLevel.useMemory and not kept.storageLevel.useMemory
    spark.catalog.uncacheTable("warmed_columns")
    assert not again.storageLevel.useMemory


@pytest.mark.parametrize("job", [jobs.frame_fallback_tables, jobs.warm_resident_columns, jobs.warm_perspective_columns])
def test_maintenance_jobs_load_the_tables_they_list(spark, data_root, scratch_dir, job):
    listed = job(spark, str(data_root / "sf0.001"), out_dir=scratch_dir)
    assert listed.count() > 0
    store = next(Path(scratch_dir).glob(f"{job.__name__}/*"))
    log = spark.read.parquet(f"{store}/refresh_log").groupBy("model_id").agg(F.collect_set("status").alias("statuses"))
    assert {r.model_id for r in log.collect()} == {r.model_id for r in listed.select("model_id").distinct().collect()}
    assert log.filter(F.size("statuses") != 2).isEmpty()
    assert not model_refresh.current_rows(spark, str(store)).isEmpty()


def test_refresh_accounts_for_every_source_row(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.001")
    counts = jobs.refresh_models(spark, folder, out_dir=scratch_dir)
    partitions = jobs.list_partitions(spark, folder)
    assert counts.count() == partitions.count()
    source = partitions.withColumn("source_table", F.expr("substring_index(query, 'FROM ', -1)")).join(
        read_table(spark, folder, "lakehouse_rows"), ["model_id", "partition_name", "source_table"])
    total = counts.agg(F.sum("loaded_rows"), F.sum("rejected_rows")).first()
    assert total[0] + total[1] == source.count() and min(total) > 0
