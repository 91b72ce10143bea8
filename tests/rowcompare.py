"""Order-insensitive comparison of Spark rows with DuckDB rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["product", "sales_statistic", "product_composition", "composition", "shell_task_info"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and value == 0.0:
        return 0.0
    return value


def _key(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return (1, str(value))
        return (0, round(value, digits))
    if isinstance(value, tuple):
        return (2, tuple(_key(v, digits) for v in value))
    if value is None:
        return (-1, "")
    return (3, str(value))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list, expected: list, rel: float = 1e-9, abs_tol: float = 1e-9, digits: int = 4):
    """Multisets of rows are equal, floats compared with tolerance."""
    left = sorted((tuple(_norm(v) for v in row) for row in actual), key=lambda r: _key(r, digits))
    right = sorted((tuple(_norm(v) for v in row) for row in expected), key=lambda r: _key(r, digits))
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert _close(a, b, rel, abs_tol), f"row {i}: {a!r} != {b!r}"
