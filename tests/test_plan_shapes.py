"""Physical plans: no row-at-a-time Python, no cartesian products, only the needed tables scanned."""

from __future__ import annotations

import pytest

from semlake import jobs

# apply_measure_changes re-encodes edited documents with one vectorised pandas UDF by design.
ARROW_UDF_ALLOWED = {"apply_measure_changes"}
READ_ONLY = [n for n in ("list_models", "list_columns", "list_synonyms", "report_pages", "report_visuals",
                         "visual_objects", "report_field_lineage", "unused_model_objects", "column_sizes",
                         "hot_columns", "model_memory_by_capacity", "refresh_request_status",
                         "refresh_failure_summary", "workspace_guardrails", "lakehouse_details",
                         "evaluate_measure", "column_statistics", "column_statistics_approx", "top_n")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan or name in ARROW_UDF_ALLOWED
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_measure_scans_only_needed_tables_and_columns(spark, data_root):
    df = jobs.evaluate_measure(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for table in ("supplier", "part.parquet", "events"):
        assert table not in plan
    assert "l_shipdate" not in plan and "l_comment" not in plan and "o_totalprice" not in plan


def test_model_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.list_models(spark, str(data_root / "sf0.001")))
    assert "EqualTo(item_type,SemanticModel)" in plan


def test_exact_statistics_copy_no_rows(spark, data_root):
    assert "Expand" not in _plan(jobs.column_statistics(spark, str(data_root / "sf0.001")))


def test_payloads_of_older_fetches_are_not_shuffled(spark, data_root):
    plan = _plan(jobs.list_models(spark, str(data_root / "sf0.001")))
    # From the top: the exchange, the partial aggregation with the payload, and below it the join that leaves only newest fetches.
    above, below = plan.split("partial_min(", 1)
    assert "Join" not in above and "BroadcastHashJoin [item_id" in below
    assert "ReadSchema: struct<item_id:bigint,item_type:string,fetched_at:timestamp>" in below.split("BroadcastExchange")[1]


def test_aggregations_combine_map_side_before_shuffling(spark, data_root):
    d = str(data_root / "sf0.001")
    # Current fetch per item: a partial min_by runs before the shuffle on item_id.
    assert "partial_min(" in _plan(jobs.list_models(spark, d))
    # Revenue: the fact table is pre-aggregated by order key, then again after the joins.
    assert _plan(jobs.evaluate_measure(spark, d)).count("partial_sum") >= 2
    # Request status: events are de-duplicated, then reduced per request, both with partial steps.
    plan = _plan(jobs.refresh_request_status(spark, d))
    assert "partial_max_by" in plan and plan.count("HashAggregate") >= 2
    # Sketches merge map-side.
    assert "partial_approx_count_distinct" in _plan(jobs.column_statistics_approx(spark, d))
    assert "partial_percentile_approx" in _plan(jobs.refresh_duration_percentiles(spark, d))

