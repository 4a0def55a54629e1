"""Columns that a model uses itself, and reloading what failed refreshes left stale."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from semlake import jobs
from semlake.plans import retry
from semlake.plans.tables import RefreshFailed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_removable_columns_occur_in_no_expression(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    removable = {tuple(r)[:3] for r in jobs.removable_columns(spark, tables_dir).collect()}
    unused = {(r.model_id, r.table_name, r.object_name) for r in jobs.unused_model_objects(spark, tables_dir).collect()
              if r.object_type == "Column"}
    used = set()
    for r in jobs.list_relationships(spark, tables_dir).collect():
        used |= {(r.model_id, r.from_table, r.from_column), (r.model_id, r.to_table, r.to_column)}
    used |= {(r.model_id, r.table_name, r.column_name) for r in jobs.list_hierarchies(spark, tables_dir).collect()}
    texts = [(r.model_id, r.table_name, r.expression or "") for job in (jobs.list_measures, jobs.list_calculation_items)
             for r in job(spark, tables_dir).collect()]
    texts += [(r.model_id, r.table_name, r.filter_expression or "") for r in jobs.list_row_security(spark, tables_dir).collect()]
    by_model = {}
    for model, own, text in texts:
        by_model.setdefault(model, []).append((own, text))
    for model, table, column in unused:
        for own, text in by_model.get(model, []):
            at = text.find(f"[{column}]")
            if f"'{table}'[{column}]" in text or (own == table and at >= 0 and text[at - 1:at] != "'"):
                used.add((model, table, column))
    assert removable == unused - used and removable


def _status(spark, *rows):
    return spark.createDataFrame([(*scope, status, "full", datetime(2026, 1, day)) for *scope, status, day in rows],
                                 "model_id long, table_name string, partition_name string, status string, refresh_type string, last_status_at timestamp")


def test_stale_scopes(spark):
    status = _status(
        spark, (1, None, None, "Failed", 5), (1, "A", None, "Failed", 6), (1, "A", "p", "Completed", 9),
        (2, "A", None, "Failed", 1), (2, "A", "p", "Failed", 3), (2, "B", "p", "Failed", 2), (2, "B", None, "Completed", 4),
        (2, "C", "p", "Failed", 4), (2, "C", "p", "Completed", 4), (3, "A", None, "Failed", 1), (3, None, None, "Completed", 2))
    got = {tuple(r)[:4]: r.last_failed_at.day for r in retry.stale_scopes(status).collect()}
    assert got == {(1, None, None, 2): 6, (2, "A", None, 2): 3, (2, "C", "p", 1): 4}


ROWS = "model_id long, source_table string, partition_name string, cells array<struct<name string, value string>>"


def test_reload_replaces_only_what_it_names(spark, scratch_dir):
    def load(scopes, value):
        rows = spark.createDataFrame([(m, t, p, [("v", value)]) for m in (1, 2) for t in ("dbo.A_B", "dbo.C") for p in "pq"], ROWS)
        wanted = spark.createDataFrame(scopes, "model_id long, table_name string, partition_name string")
        return {tuple(r)[:3]: r.rows_reloaded for r in retry.reload(spark, wanted, rows, scratch_dir).collect()}

    assert load([(1, None, None), (2, "C", None), (3, None, None)], "old") == {(1, None, None): 4, (2, "C", None): 2, (3, None, None): 0}
    assert load([(1, "A B", None), (2, "C", "q")], "new") == {(1, "A B", None): 2, (2, "C", "q"): 1}
    rows = {(r.model_id, r.source_table, r.partition_name): r.cells[0].value for r in retry.current_rows(spark, scratch_dir).collect()}
    assert rows == {(1, "dbo.A_B", "p"): "new", (1, "dbo.A_B", "q"): "new", (1, "dbo.C", "p"): "old", (1, "dbo.C", "q"): "old",
                    (2, "dbo.C", "p"): "old", (2, "dbo.C", "q"): "new"}
    log = spark.read.parquet(f"{scratch_dir}/refresh_log").groupBy("model_id", "status").count().collect()
    assert {tuple(r) for r in log} == {(m, s, n) for m, n in ((1, 2), (2, 2), (3, 1)) for s in ("InProgress", "Completed")}


def test_failed_reload_raises_and_is_logged(spark, scratch_dir):
    scopes = spark.createDataFrame([(1, None, None)], "model_id long, table_name string, partition_name string")
    rows = spark.createDataFrame([(1, "dbo.A", "p", [("v", "1")])], ROWS)
    retry.reload(spark, scopes, rows, scratch_dir)
    broken = rows.withColumn("partition_name", F.when(F.length("partition_name") > 0, F.raise_error(F.lit("source is gone"))).cast("string"))
    with pytest.raises(RefreshFailed, match="source is gone"):
        retry.reload(spark, scopes, broken, scratch_dir)
    assert retry.current_rows(spark, scratch_dir).count() == 1
    assert spark.read.parquet(f"{scratch_dir}/refresh_log").filter("status = 'Failed'").count() == 1
