"""Each query against its reference SQL, run by DuckDB over the same tables."""

from pathlib import Path

import pytest
from rowcompare import assert_same_rows, duckdb_rows

import shelfcast
from shelfcast import entrypoints

SQL_FILES = sorted(Path(shelfcast.__file__).parent.rglob("*.sql"))
LIBRARY_QUERIES = [p for p in SQL_FILES if hasattr(entrypoints, p.stem)]


FORECAST_QUERIES = [p for p in LIBRARY_QUERIES if not p.stem.startswith(("bom_", "composition_", "material_"))]


@pytest.mark.parametrize("sql_file", LIBRARY_QUERIES, ids=[p.stem for p in LIBRARY_QUERIES])
@pytest.mark.parametrize("scale", ["sf0.001"])
def test_query_matches_reference_sql(spark, data_root, sql_file, scale):
    tables = f"{data_root}/{scale}"
    columns, expected = duckdb_rows(tables, sql_file.read_text())
    actual = getattr(entrypoints, sql_file.stem)(spark, tables).select(*columns).collect()
    assert_same_rows(actual, expected, rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("sql_file", FORECAST_QUERIES, ids=[p.stem for p in FORECAST_QUERIES])
def test_forecast_queries_match_on_dirty_tables(spark, data_root, sql_file):
    tables = f"{data_root}/odd"
    columns, expected = duckdb_rows(tables, sql_file.read_text())
    actual = getattr(entrypoints, sql_file.stem)(spark, tables).select(*columns).collect()
    assert_same_rows(actual, expected, rel=1e-7, abs_tol=1e-7)


def test_every_sql_file_names_a_query():
    assert {p.stem for p in SQL_FILES} == {p.stem for p in LIBRARY_QUERIES}
