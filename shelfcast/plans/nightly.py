"""The nightly run over catalog tables: forecasts, material needs and shortages together."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import format_stamp
from shelfcast.operators.bom import bom_explosion
from shelfcast.plans.forecast import (
    ForecastParams,
    check_finite,
    forecast_report,
    material_demand_forecast,
    sales_forecast,
)
from shelfcast.plans.materials import BOM_SLICE, check_integer_ids, composition_rows
from shelfcast.plans.report_job import stage_report
from shelfcast.plans.stock import material_shortfall
from shelfcast.scratch import materialize
from shelfcast.sources.catalog import stage_partition, stage_table
from shelfcast.sources.tables import read_bom_edges, read_products, read_sales, read_stock


@dataclass(frozen=True)
class PlanningTables:
    """Names of the catalog tables that the run reads (the first four) and writes."""

    products: str
    sales: str
    edges: str
    stock: str
    report: str
    composition: str
    shortage: str


def nightly_planning_job(spark: SparkSession, tables: PlanningTables, params: ForecastParams, task_id: str) -> DataFrame:
    """Forecast, explode and find shortages, then publish all three.

    All results are computed, checked and written, and all targets are checked, before any
    table changes; missing targets are created. Returns the rows and the total of each written table by ``pt``.
    """
    params = params.validated()
    begin = format_stamp(dt.datetime.now())
    products = read_products(spark, tables.products)
    edges, stock = read_bom_edges(spark, tables.edges), read_stock(spark, tables.stock)

    forecast = materialize(sales_forecast(products, read_sales(spark, tables.sales), params), "forecast")
    check_finite(forecast)
    explosion = materialize(bom_explosion(products, edges), "explosion")
    needs = check_integer_ids(materialize(composition_rows(products, explosion), "composition-rows"))
    shortage = materialize(material_shortfall(material_demand_forecast(forecast, explosion), stock), "shortage")
    end = format_stamp(max(dt.datetime.now(), dt.datetime.fromisoformat(begin)))
    report = materialize(forecast_report(forecast, task_id, begin, end), "report")

    ready = [
        stage_report(report, tables.report),
        stage_partition(needs.drop("pt"), tables.composition, "pt", BOM_SLICE),
        stage_table(shortage, tables.shortage),
    ]
    for publish in ready:
        publish()
    written = [
        ("shell_task_info", tables.report, "result"),
        ("composition", tables.composition, "composition_num"),
        ("material_shortage", tables.shortage, "shortage"),
    ]
    return reduce(DataFrame.unionByName, [
        spark.table(table).groupBy("pt").agg(F.count("*").alias("row_count"), F.sum(total).alias("total"))
        .select(F.lit(name).alias("table_name"), "pt", "row_count", "total")
        for name, table, total in written
    ])
