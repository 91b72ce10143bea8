"""Keeps the forecasts of all tasks and scores them once their horizon is over.

A forecast run replaces the report table. This job, run before it, carries the report rows
into a history table and compares every forecast that is old enough with what was sold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_sale_day
from shelfcast.operators.activity import daily_sales
from shelfcast.operators.joins import small_side
from shelfcast.scratch import materialize
from shelfcast.sources.catalog import replace_table
from shelfcast.sources.tables import REPORT_SCHEMA, read_products, read_report_rows, read_sales

#: Forecast days as the report's parameter text holds them: after this label, up to a line break or the end.
DAYS_TEXT = r"(?s)^.*?预测天数：(.*?)(?:<br/>|\z)"
#: Python writes dates before this one in a form that Spark doesn't read. No sales are that old.
OLDEST_SALE = dt.date(1000, 1, 1)
WINDOW = ["product_id", "pt", "begun", "predict_days"]


def forecast_days(params: Column) -> Column:
    """The forecast days that a report row's parameter text names, NULL unless a positive whole number."""
    text = F.regexp_extract(params, DAYS_TEXT, 1)
    days = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))
    return F.when(days > 0, days)


def sales_in_windows(windows: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """``windows`` in which something was sold, with the ``actual`` total of ``predict_days`` days from ``begun``.

    Every window ends by ``as_of``. It is laid out by day, within the days that have sales, and
    joined with the per-day totals on equal keys. No product's windows are compared with all its days.
    """
    begin = windows.agg(F.greatest(F.min("begun"), F.lit(OLDEST_SALE))).first()[0]
    daily = materialize(daily_sales(sales, begin, as_of).select("product_id", "pt", "sale_date", "day_sum"), "sales-daily")
    first_sale = F.lit(daily.agg(F.min("sale_date")).first()[0] or as_of)
    last = F.date_add("begun", F.col("predict_days") - 1)
    days = windows.where(last >= first_sale).select("*", F.explode(F.sequence(F.greatest("begun", first_sale), last)).alias("sale_date"))
    return days.join(daily, ["product_id", "pt", "sale_date"]).groupBy(*WINDOW).agg(F.sum("day_sum").alias("actual"))


def scored_forecasts(rows: DataFrame, products: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Report rows with ``predict_days``, ``status``, ``actual`` and ``error`` (forecast less actual sales).

    ``status`` is the first that applies: 'unreadable' (no begin date or forecast days), 'open'
    (the horizon ends after ``as_of``), 'unknown_sku' (not in the catalog under this ``pt``),
    'shared_sku' (several products have it), 'scored'. Only scored rows have the last two columns.
    """
    skus = products.groupBy(F.col("pro_sku").alias("sku"), "pt").agg(F.min("id").alias("product_id"), F.max("id").alias("last_id"))
    status = (
        F.when(F.col("begun").isNull() | F.col("predict_days").isNull(), "unreadable")
        .when(F.col("predict_days") > F.date_diff(F.lit(as_of), F.col("begun")), "open")
        .when(F.col("product_id").isNull(), "unknown_sku")
        .when(F.col("product_id") != F.col("last_id"), "shared_sku")
        .otherwise("scored")
    )
    dated = rows.select("*", parse_sale_day(F.col("begin_date")).alias("begun"), forecast_days(F.col("params")).alias("predict_days"))
    judged = dated.join(small_side(skus), ["sku", "pt"], "left").withColumn("status", status).drop("last_id")
    judged = materialize(judged, "judged-forecasts")
    windows = judged.where("status = 'scored'").select(*WINDOW).distinct()
    actual = F.when(F.col("status") == "scored", F.coalesce("actual", F.lit(0.0)))
    return (
        judged.join(sales_in_windows(windows, sales, as_of), WINDOW, "left")
        .withColumn("actual", actual)
        .select(*REPORT_SCHEMA.names, "predict_days", "status", "actual", (F.col("result") - F.col("actual")).alias("error"))
    )


def forecast_history_job(
    spark: SparkSession, report_source, product_source, sales_source, table: str, as_of: dt.date
) -> DataFrame:
    """Bring the history ``table`` up to date with the report table and score all its rows anew.

    Rows of tasks that the report table holds are taken from there, repeats included; rows of
    other tasks stay. So a second run doubles nothing. A missing table is created. Returns the
    table read back.
    """
    rows = read_report_rows(spark, report_source)
    if spark.catalog.tableExists(table):
        tasks = small_side(rows.select(F.col("shell_task_id").alias("task")).distinct())
        earlier = read_report_rows(spark, table)
        rows = rows.unionByName(earlier.join(tasks, F.col("shell_task_id").eqNullSafe(F.col("task")), "left_anti"))
    replace_table(scored_forecasts(rows, read_products(spark, product_source), read_sales(spark, sales_source), as_of), table)
    return spark.table(table)
