"""Small hand-built inputs whose expected results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from shelfcast.sources.tables import BOM_EDGE_SCHEMA, PRODUCT_SCHEMA, SALES_SCHEMA

AS_OF = dt.date(2024, 3, 23)
LOADED = dt.datetime(2024, 3, 23, 1, 0, 0)


def day_text(k: int) -> str:
    """The sales day ``AS_OF - k`` at midnight, as stored."""
    return (AS_OF - dt.timedelta(days=k)).isoformat() + " 00:00:00"


def forecast_products(spark):
    rows = [(1, "A", 0), (2, "B", 0), (3, "C", 0), (4, None, 0), (5, "", 0), (6, " ", 0)]
    return spark.createDataFrame(rows, PRODUCT_SCHEMA)


def forecast_sales_rows():
    rows = [(1, float(k), day_text(k), 0) for k in range(1, 74)]
    rows += [(2, 1.0, day_text(k), 0) for k in range(1, 20)]
    rows += [(2, 100.0, day_text(0), 0), (2, 100.0, day_text(31), 0)]
    rows += [(2, -5.0, day_text(20), 0), (2, None, day_text(21), 0), (2, 0.0, day_text(22), 0)]
    rows += [(3, 2.0, day_text(k), pt) for k in range(1, 11) for pt in (1, 2)]
    return rows


def forecast_sales(spark, extra=()):
    rows = forecast_sales_rows() + list(extra)
    return spark.createDataFrame([(p, c, d, pt, LOADED) for p, c, d, pt in rows], SALES_SCHEMA)


def bom_products(spark, ids=(1, 2, 5, 6, 7)):
    return spark.createDataFrame([(i, f"S{i}", 0) for i in ids], PRODUCT_SCHEMA)


BOM_EDGES = [
    ("1", "2", 2.0),
    ("1", "3", 3.0),
    ("2", "4", 5.0),
    ("3", "4", 7.0),
    ("3", "9", 0.5),
    ("3", "9", 0.5),
    ("2", "2", 9.0),
    ("6", "6", 4.0),
    ("7", "4", 0.0),
    ("8", "4", 1.0),
    (None, "4", 1.0),
]


def bom_edges(spark, extra=()):
    return spark.createDataFrame(BOM_EDGES + list(extra), BOM_EDGE_SCHEMA)
