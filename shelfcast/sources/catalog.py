"""Replace all rows of a catalog table, or of one of its partitions, in one step.

The new rows go into a new folder beside the table's present one and can be checked
there. Then the catalog is told that the table, or the partition, lies in that folder.
Until then readers see the old rows, so a run that fails or stops leaves the table as it
was and can be started again. The result is an ordinary table: ``spark.table`` and SQL
read it. Sessions that read the table before may have to run ``REFRESH TABLE``.

Writing and publishing can be done apart: ``stage_table`` and ``stage_partition`` check
the target and write the rows, and return what publishes them. A run with several targets
so changes none of them before all are ready.

The old folders stay, for queries that still read them; the table's owner may remove
them later.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Receives the written rows before they are published, and raises to stop the write.
Check = Callable[[DataFrame], None]
#: Makes rows that are already written the content of their table.
Publish = Callable[[], object]

FORMATS = ("parquet", "orc")


def read_source(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Rows of a DataFrame, a Parquet path (a text with a slash) or a catalog table's name."""
    if isinstance(source, DataFrame):
        return source
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def _stored(spark: SparkSession, table: str) -> tuple[str, str]:
    """The format of an existing table and the folder that its own folder lies in."""
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    stored = details["Provider"].lower()
    if stored not in FORMATS:
        raise ValueError(f"{table} is stored as {stored}; only {' and '.join(FORMATS)} tables can be replaced")
    return stored, details["Location"].rstrip("/").rpartition("/")[0]


def _home(spark: SparkSession, table: str) -> str:
    """The folder of the database that a new table belongs to."""
    database = table.rpartition(".")[0] or spark.catalog.currentDatabase()
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def _write(rows: DataFrame, table: str, home: str, stored: str, check: Check | None) -> str:
    folder = f"{home}/{table.rpartition('.')[2].strip('`')}-{uuid.uuid4().hex}"
    rows.write.format(stored).save(folder)
    if check is not None:
        check(rows.sparkSession.read.schema(rows.schema).format(stored).load(folder))
    return folder


def _quoted(folder: str) -> str:
    return "'" + folder.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _conform(rows: DataFrame, present: DataFrame, table: str) -> DataFrame:
    """``rows`` with the columns of ``present``, failing if one is missing or of another type."""
    types = dict(rows.dtypes)
    for name, kind in present.dtypes:
        if types.get(name) != kind:
            raise ValueError(f"{table}: rows need column {name} {kind}")
    return rows.select(*[F.col(f"`{name}`") for name in present.columns])


def stage_table(rows: DataFrame, table: str, check: Check | None = None) -> Publish:
    """Write ``rows`` as the new content of ``table``; the returned function puts them in place.

    A missing table is created then.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        new = _write(rows, table, _home(spark, table), FORMATS[0], check)
        return lambda: spark.catalog.createTable(table, path=new, source=FORMATS[0], schema=rows.schema)
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} is partitioned; replace its partitions one by one")
    stored, home = _stored(spark, table)
    folder = _write(_conform(rows, spark.table(table), table), table, home, stored, check)
    return lambda: spark.sql(f"ALTER TABLE {table} SET LOCATION {_quoted(folder)}")


def replace_table(rows: DataFrame, table: str, check: Check | None = None) -> None:
    """Make ``rows`` the whole content of ``table``, which is created if it is missing."""
    stage_table(rows, table, check)()


def stage_partition(rows: DataFrame, table: str, column: str, value: int, check: Check | None = None) -> Publish:
    """Write ``rows`` as the new partition ``column = value`` of ``table``; the returned function puts them in place.

    ``rows`` come without that column. Other partitions are kept, and without rows the
    partition becomes empty. A missing table is created then.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        new = _write(rows, table, _home(spark, table), FORMATS[0], check)
        schema = rows.limit(0).withColumn(column, F.lit(value)).schema

        def create() -> None:
            spark.createDataFrame([], schema).write.partitionBy(column).saveAsTable(table, format=FORMATS[0])
            spark.sql(f"ALTER TABLE {table} ADD PARTITION ({column} = {int(value)}) LOCATION {_quoted(new)}")

        return create
    if [c.name for c in spark.catalog.listColumns(table) if c.isPartition] != [column]:
        raise ValueError(f"{table} is not partitioned by {column} alone")
    stored, home = _stored(spark, table)
    folder = _write(_conform(rows, spark.table(table).drop(column), table), table, home, stored, check)
    partition = f"PARTITION ({column} = {int(value)})"
    present = spark.sql(f"SHOW PARTITIONS {table}").where(F.col("partition") == f"{column}={int(value)}").count()
    change = f"{partition} SET LOCATION" if present else f"ADD {partition} LOCATION"
    return lambda: spark.sql(f"ALTER TABLE {table} {change} {_quoted(folder)}")


def replace_partition(rows: DataFrame, table: str, column: str, value: int, check: Check | None = None) -> None:
    """Make ``rows`` the whole content of the partition ``column = value`` of ``table``, as ``stage_partition`` says."""
    stage_partition(rows, table, column, value, check)()
