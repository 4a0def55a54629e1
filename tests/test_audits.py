"""Audits with approximate parts: exact columns against DuckDB, estimates against their error bounds."""

from __future__ import annotations

import pytest

from semlake import jobs
from tests.compare import duckdb_rows

LAG_SQL = """
WITH ev AS (
    SELECT DISTINCT lower(request_id) AS request_id, model_id, status_at, logged_at, table_name, partition_name,
           refresh_type, status, message
    FROM refresh_log
)
SELECT model_id, list_sort(list(epoch_us(logged_at) - epoch_us(status_at))) AS lags
FROM ev GROUP BY model_id
"""

HISTORY_SQL = """
WITH parts AS (
    SELECT item_id, fetched_at,
           list_filter(definition.parts, lambda p: p.path = CASE item_type WHEN 'Report' THEN 'report.json'
                                                                WHEN 'SemanticModel' THEN 'model.bim' END)[1].payload
               AS payload
    FROM item_definitions
)
SELECT item_id, count(*) AS fetches, count(DISTINCT payload) AS distinct_payloads,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM parts GROUP BY item_id
"""


def _within_rank(values, estimate, q, tol=0.01):
    n = len(values)
    ranks = [i for i, v in enumerate(values) if abs(v / 1e6 - estimate) < 1e-6]
    return any(abs(r - q * n) <= tol * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_lag(spark, data_root, folder):
    d = str(data_root / folder)
    got = {r.model_id: r for r in jobs.refresh_arrival_lag(spark, d).collect()}
    _, rows = duckdb_rows(LAG_SQL, d)
    assert set(got) == {r[0] for r in rows}
    for model_id, lags in rows:
        r = got[model_id]
        assert r.events == len(lags)
        assert abs(r.max_lag_seconds - lags[-1] / 1e6) < 1e-6
        assert r.late_events == sum(1 for v in lags if v > 3600 * 1e6)
        assert _within_rank(lags, r.p50_lag_seconds, 0.5) and _within_rank(lags, r.p95_lag_seconds, 0.95)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fetch_history(spark, data_root, folder):
    d = str(data_root / folder)
    got = {r.item_id: r for r in jobs.definition_fetch_history(spark, d).collect()}
    _, rows = duckdb_rows(HISTORY_SQL, d)
    errors = {r.item_id: r.error for r in jobs.decode_definitions(spark, d).collect()}
    assert set(got) == {r[0] for r in rows}
    for item_id, fetches, distinct, first, last in rows:
        r = got[item_id]
        assert (r.fetches, r.distinct_payloads) == (fetches, distinct)
        assert r.first_fetched_at == first.replace(tzinfo=None) and r.last_fetched_at == last.replace(tzinfo=None)
        assert r.current_error == errors[item_id]


REQUEST_SQL = """
WITH ev AS (SELECT DISTINCT lower(request_id) AS request_id, model_id, status_at, logged_at, table_name,
                            partition_name, refresh_type, status, message FROM refresh_log)
SELECT request_id, min(status_at) AS first_at, max(status_at) AS last_at FROM ev GROUP BY request_id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_percentiles_within_rank_error(spark, data_root, folder):
    d = str(data_root / folder)
    status = {r.request_id: r for r in jobs.refresh_request_status(spark, d).collect()}
    durations: dict[int, list[int]] = {}
    for r in status.values():
        if r.status == "Completed":
            us = int((r.last_status_at - r.first_status_at).total_seconds() * 1e6)
            durations.setdefault(r.model_id, []).append(us)
    got = {r.model_id: r for r in jobs.refresh_duration_percentiles(spark, d).collect()}
    assert set(got) == set(durations)
    for model_id, values in durations.items():
        values.sort()
        r = got[model_id]
        assert r.completed_requests == len(values)
        assert _within_rank(values, r.p50_seconds, 0.5) and _within_rank(values, r.p95_seconds, 0.95)


def test_approx_cardinality_within_five_percent(spark, data_root):
    d = str(data_root / "sf0.01")
    exact = {(r.table_name, r.column_name): r.cardinality for r in jobs.column_statistics(spark, d).collect()}
    approx = {(r.table_name, r.column_name): r.approx_cardinality
              for r in jobs.column_statistics_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key
