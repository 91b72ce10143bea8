"""Product activity kept current while sales rows arrive as a stream.

For a fixed run date ``T`` the activity of a product is the number of its positive sales
rows dated in ``[T-30, T)`` and their sum in ``[T-14, T)``. Rows may arrive late (loaded
days after their sales day); they still count, so the aggregation has no watermark. Its
state holds one row per product, which grows with the catalog, not with the sales.

Spark keeps the running totals in its state store under the checkpoint location. Each
micro-batch replaces the result table by the totals of all products, so a batch replayed
after a restart leaves the same table: nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.activity import recent_positive_sales
from shelfcast.sources.catalog import replace_table
from shelfcast.sources.tables import SALES_SCHEMA, read_sales


def activity_totals(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """``active_rows`` and ``sales_14d`` per product over a (streaming) frame of sales rows."""
    rows = recent_positive_sales(read_sales(sales.sparkSession, sales), as_of)
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("active_rows"),
        F.sum(F.when(F.col("in_14d"), F.col("count")).otherwise(0.0)).alias("sales_14d"),
    )


def run_activity_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_location: str,
    table: str,
    as_of: dt.date,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process every sales file not yet seen under ``source_dir`` and return the result table.

    Files are taken oldest first, ``files_per_batch`` per micro-batch, and the query stops
    once it has caught up. Running it again later picks up only new files. ``table`` is a
    catalog table, created if it is missing.
    """
    stream = (
        spark.readStream.schema(SALES_SCHEMA)
        .option("maxFilesPerTrigger", int(files_per_batch))
        .parquet(source_dir)
    )
    query = (
        activity_totals(stream, as_of)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(lambda totals, _batch_id: replace_table(totals, table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not spark.catalog.tableExists(table):
        replace_table(activity_totals(spark.createDataFrame([], SALES_SCHEMA), as_of), table)
    spark.catalog.refreshTable(table)
    return spark.table(table)
