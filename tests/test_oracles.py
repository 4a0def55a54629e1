"""Every job with a SQL oracle matches DuckDB over the same tables (sf0.01 and the odd tables)."""

from __future__ import annotations

from pathlib import Path

import pytest

from semlake import jobs
from tests.compare import diff, duckdb_rows, rows_multiset

SQL_DIR = Path(__file__).resolve().parents[1] / "semlake" / "sql"
ALIASES = {"read_table": "read_table_preview"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
ORDERED = {"list_workspaces", "system_view_query", "column_statistics"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, data_root, name, folder):
    tables_dir = str(data_root / folder)
    df = getattr(jobs, ALIASES.get(name, name))(spark, tables_dir)
    got = df.collect()
    cols, expected = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), tables_dir)
    assert df.columns == cols
    assert rows_multiset(got) == rows_multiset(expected), diff(got, expected)
