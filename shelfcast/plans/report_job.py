"""The whole forecast run: forecast every valid product and replace the report table.

Order of work: check the parameters, read and check the inputs, compute the forecast
once (materialised), refuse non-finite forecasts, render the report rows and publish
them as the table's whole new content. The table is only touched by that last step,
so a failed run leaves it unchanged and a rerun gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import format_stamp
from shelfcast.functions.numbers import is_finite
from shelfcast.plans.forecast import (
    ForecastParams,
    NonFiniteForecast,
    check_finite,
    forecast_report,
    sales_forecast,
)
from shelfcast.scratch import materialize
from shelfcast.sources.catalog import Publish, stage_table
from shelfcast.sources.tables import read_products, read_report_rows, read_sales


def _check_results(rows: DataFrame) -> None:
    bad = rows.filter(~is_finite(F.col("result")) | F.col("result").isNull()).limit(5).collect()
    if bad:
        raise NonFiniteForecast(f"report rows without a finite result: {bad}")


def stage_report(report: DataFrame, table: str) -> Publish:
    """Write and check the new rows of the report table; the returned function publishes them."""
    return stage_table(read_report_rows(report.sparkSession, report), table, check=_check_results)


def replace_report(report: DataFrame, table: str, mode: str) -> DataFrame:
    """Replace every row of the catalog table ``table``; ``mode`` must be 'replace_all'.

    The rows are written once and checked (every ``result`` finite) before the table
    shows them, so it is never touched by rows that fail. A missing table is created.
    Returns the table read back.
    """
    if mode != "replace_all":
        raise ValueError("the report table only supports mode='replace_all'")
    stage_report(report, table)()
    return report.sparkSession.table(table)


def sales_forecast_job(
    spark: SparkSession,
    product_source,
    sales_source,
    table: str,
    params: ForecastParams,
    task_id: str,
    clock: Callable[[], dt.datetime] = dt.datetime.now,
) -> DataFrame:
    """Run the forecast for ``params`` and make its report rows the table's whole content."""
    params = params.validated()
    begin_date = format_stamp(clock())
    products = read_products(spark, product_source)
    sales = read_sales(spark, sales_source)
    forecast = materialize(sales_forecast(products, sales, params), "forecast")
    check_finite(forecast)
    finish_date = format_stamp(max(clock(), dt.datetime.strptime(begin_date, "%Y-%m-%d %H:%M:%S")))
    report = forecast_report(forecast, task_id, begin_date, finish_date)
    return replace_report(report, table, "replace_all")
