"""Definition-based jobs against plain-Python re-derivations from the raw rows."""

from __future__ import annotations

import datetime as dt

import pytest

from semlake import jobs
from tests import brute
from tests.compare import diff, rows_multiset

CASES = {
    "report_filters": brute.report_filters,
    "page_filters": brute.page_filters,
    "visual_filters": brute.visual_filters,
    "report_pages": brute.report_pages,
    "report_visuals": brute.report_visuals,
    "visual_objects": brute.visual_objects,
    "visual_interactions": brute.visual_interactions,
    "report_bookmarks": brute.report_bookmarks,
    "list_hierarchies": brute.list_hierarchies,
    "list_calculation_items": brute.list_calculation_items,
    "list_perspectives": brute.list_perspectives,
    "list_translations": brute.list_translations,
    "list_expressions": brute.list_expressions,
    "list_datasources": brute.list_datasources,
    "list_row_security": brute.list_row_security,
    "list_annotations": brute.list_annotations,
    "lake_source_tables": brute.lake_source_tables,
    "warm_perspective_columns": brute.warm_perspective_columns,
    "relationship_reachability": brute.relationship_reachability,
    "sku_guardrails": brute.html_limits,
    "report_field_lineage": brute.report_field_lineage,
    "unused_model_objects": brute.unused_model_objects,
    "visual_type_usage": brute.visual_type_usage,
    "apply_measure_changes": brute.apply_measure_changes,
}


def _plain(rows):
    """Spark rows as tuples; timestamps from synonyms compared as ISO text."""
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_bruteforce(spark, data_root, name, folder):
    tables_dir = str(data_root / folder)
    got = _plain(getattr(jobs, name)(spark, tables_dir).collect())
    expected = CASES[name](tables_dir)
    assert rows_multiset(got) == rows_multiset(expected), diff(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_synonyms_match_bruteforce(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    got = [tuple(r) for r in jobs.list_synonyms(spark, tables_dir).collect()]
    expected = []
    for r in brute.list_synonyms(tables_dir):
        ts = r[-1]
        if ts is not None:
            ts = dt.datetime.fromisoformat(ts[:26].replace("Z", "") if len(ts) > 26 else ts.replace("Z", ""))
        expected.append((*r[:-1], ts))
    assert rows_multiset(got) == rows_multiset(expected), diff(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_columns_extended_is_listing_plus_sizes(spark, data_root, folder):
    d = str(data_root / folder)
    listed = {(r.model_id, r.table_name, r.column_name): r.data_type for r in jobs.list_columns(spark, d).collect()}
    sizes = {(r.model_id, r.table_name, r.column_name): r for r in jobs.column_sizes(spark, d).collect()}
    got = jobs.list_columns_extended(spark, d).collect()
    assert len(got) == len(jobs.list_columns(spark, d).collect())
    for r in got:
        key = (r.model_id, r.table_name, r.column_name)
        assert r.data_type == listed[key]
        s = sizes.get(key)
        if s is None:
            assert (r.hierarchy_size, r.dictionary_size, r.data_size, r.total_size) == (0, 0, 0, 0)
            assert (r.is_resident, r.temperature, r.last_accessed) == (None, None, None)
        else:
            assert (r.hierarchy_size, r.dictionary_size, r.data_size, r.total_size, r.is_resident, r.temperature,
                    r.last_accessed) == (s.hierarchy_size, s.dictionary_size, s.data_size, s.total_size,
                                         s.is_resident, s.temperature, s.last_accessed)
