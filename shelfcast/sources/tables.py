"""Schema-checked readers for the catalog, sales and bill-of-materials tables.

Each reader takes a catalog table's name, a Parquet path or a DataFrame, checks that
every required column exists with exactly the declared type, and returns only those
columns. A wrong or missing column fails the read; nothing is silently cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.dates import parse_sale_day
from shelfcast.sources.catalog import read_source

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("pro_sku", T.StringType()),
        T.StructField("pt", T.IntegerType()),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("count", T.DoubleType()),
        T.StructField("create_date", T.StringType()),
        T.StructField("pt", T.IntegerType()),
        T.StructField("update_time", T.TimestampType()),
    ]
)

BOM_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("composition_id", T.StringType()),
        T.StructField("composition_num", T.DoubleType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("params", T.StringType()),
        T.StructField("result", T.DoubleType()),
        T.StructField("shell_task_id", T.StringType()),
        T.StructField("finish_date", T.StringType()),
        T.StructField("remark", T.StringType()),
        T.StructField("begin_date", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("result_type", T.IntegerType()),
        T.StructField("pt", T.IntegerType()),
    ]
)

COMPOSITION_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("composition_id", T.LongType()),
        T.StructField("composition_num", T.DoubleType()),
        T.StructField("pt", T.IntegerType()),
    ]
)

STOCK_SCHEMA = T.StructType(
    [
        T.StructField("composition_id", T.LongType()),
        T.StructField("pt", T.IntegerType()),
        T.StructField("units", T.DoubleType()),
    ]
)


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Return ``df`` restricted to ``schema``'s columns, failing on any mismatch."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_products(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Catalog rows ``(id, pro_sku, pt)`` as stored, repeated rows included."""
    return check_schema(read_source(spark, source), PRODUCT_SCHEMA, "product")


def read_sales(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Sales rows as stored plus ``sale_date``, the parsed calendar day (or NULL)."""
    sales = check_schema(read_source(spark, source), SALES_SCHEMA, "sales_statistic")
    return sales.select(
        "product_id",
        "count",
        "create_date",
        parse_sale_day(F.col("create_date")).alias("sale_date"),
        "pt",
        "update_time",
    )


def read_bom_edges(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """BOM edges ``(product_id, composition_id, composition_num)`` as stored text and doubles."""
    return check_schema(read_source(spark, source), BOM_EDGE_SCHEMA, "product_composition")


def read_report_rows(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Rows of the forecast report table in its nine-column layout."""
    return check_schema(read_source(spark, source), REPORT_SCHEMA, "shell_task_info")


def read_composition_rows(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Rows of the material requirements table ``(product_id, composition_id, composition_num, pt)``."""
    return check_schema(read_source(spark, source), COMPOSITION_SCHEMA, "composition")


def read_stock(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Stock on hand ``(composition_id, pt, units)`` as stored."""
    return check_schema(read_source(spark, source), STOCK_SCHEMA, "material_stock")
