import datetime as dt

import pytest
from fixtures import AS_OF, bom_edges, bom_products, forecast_products, forecast_sales
from pyspark.sql import functions as F

from shelfcast.plans import materials, report_job
from shelfcast.plans.forecast import ForecastParams, NonFiniteForecast, forecast_report, sales_forecast
from shelfcast.sources.catalog import replace_partition, replace_table
from shelfcast.sources.tables import COMPOSITION_SCHEMA, REPORT_SCHEMA, read_sales


@pytest.fixture(scope="module")
def forecast(spark):
    sales = read_sales(spark, forecast_sales(spark))
    return sales_forecast(forecast_products(spark), sales, ForecastParams(as_of=AS_OF))


def test_report_rows(forecast):
    report = {r["sku"]: r for r in forecast_report(forecast, "t-1", "2024-03-23 02:00:00", "2024-03-23 02:01:00").collect()}
    a = report["A"]
    assert a["result"] == 42.78 and a["result_type"] == 1 and a["shell_task_id"] == "t-1"
    assert a["params"] == "步长：0.1<br/>迭代次数：100<br/>预测天数：14"
    assert a["remark"].startswith("平均方差：1515.10677592")
    assert "<br/>截距：42.77709147" in a["remark"]
    assert a["remark"].count(",") == 9 and " " not in a["remark"]
    assert (a["begin_date"], a["finish_date"]) == ("2024-03-23 02:00:00", "2024-03-23 02:01:00")
    assert report["C"]["result"] == 0.0 and str(report["C"]["result"]) == "0.0"
    b = report["B"]
    assert (b["result"], b["params"], b["remark"]) == (7.0, "预测天数：14<br/>系数：0.5", "近两周销量：14.0")


def _report_table(spark, database):
    table = f"{database}.report"
    prior = [("p", 1.0, "older", "2024-01-01 00:00:00", "r", "2024-01-01 00:00:00", "X", 0, 0)]
    spark.createDataFrame(prior, REPORT_SCHEMA).write.saveAsTable(table)
    return table


def test_report_replace_all(spark, forecast, database):
    table = _report_table(spark, database)
    report = forecast_report(forecast, "t-2", "2024-03-23 02:00:00", "2024-03-23 02:00:00")
    after = report_job.replace_report(report, table, "replace_all")
    assert after.count() == 4 and after.filter(F.col("shell_task_id") != "t-2").count() == 0
    again = report_job.replace_report(report, table, "replace_all")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after.collect()))
    empty = report_job.replace_report(report.limit(0), table, "replace_all")
    assert empty.count() == 0
    with pytest.raises(ValueError):
        report_job.replace_report(report, table, "append")


def test_non_finite_forecast_stops_the_job(spark, workdir, database):
    table = _report_table(spark, database)
    products = f"{workdir}/product.parquet"
    sales = f"{workdir}/sales.parquet"
    forecast_products(spark).write.parquet(products)
    read_sales(spark, forecast_sales(spark)).drop("sale_date").write.parquet(sales)
    with pytest.raises(NonFiniteForecast):
        report_job.sales_forecast_job(spark, products, sales, table, ForecastParams(as_of=AS_OF, step_size=1e6), "t")
    assert spark.table(table).first()["shell_task_id"] == "older"
    with pytest.raises(ValueError):
        report_job.sales_forecast_job(spark, products, sales, table, ForecastParams(as_of=AS_OF, horizon=0), "t")
    stamps = iter([dt.datetime(2024, 3, 23, 2, 0, 0), dt.datetime(2024, 3, 23, 2, 0, 5)])
    after = report_job.sales_forecast_job(
        spark, products, sales, table, ForecastParams(as_of=AS_OF), "t-3", clock=lambda: next(stamps)
    )
    rows = after.collect()
    assert len(rows) == 4 and {r["shell_task_id"] for r in rows} == {"t-3"}
    assert {(r["begin_date"], r["finish_date"]) for r in rows} == {("2024-03-23 02:00:00", "2024-03-23 02:00:05")}


def test_rounding_refuses_non_finite_rows(spark, database):
    table = _report_table(spark, database)
    bad = spark.createDataFrame([("p", float("nan"), "t", "s", "r", "s", "X", 0, 0)], REPORT_SCHEMA)
    with pytest.raises(NonFiniteForecast):
        report_job.replace_report(bad, table, "replace_all")
    assert spark.table(table).count() == 1


def _composition_inputs(spark, workdir, database, edges_extra=(), ids=(1, 2, 5, 6, 7)):
    products = f"{workdir}/product-{len(ids)}-{len(edges_extra)}.parquet"
    edges = f"{workdir}/edges-{len(ids)}-{len(edges_extra)}.parquet"
    bom_products(spark, ids).write.mode("overwrite").parquet(products)
    bom_edges(spark, edges_extra).write.mode("overwrite").parquet(edges)
    table = f"{database}.composition"
    prior = [(1, 4, 99.0, 0), (42, 4, 1.0, 0), (1, 4, 2.0, 1), (1, 4, 2.0, 1), (3, 3, 3.0, 2)]
    spark.createDataFrame(prior, COMPOSITION_SCHEMA).write.partitionBy("pt").saveAsTable(table)
    return products, edges, table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_material_job_replaces_slice_zero_only(spark, workdir, database):
    products, edges, table = _composition_inputs(spark, workdir, database, ids=(1, 2, 5, 5, 6, 7))
    after = materials.material_requirements_job(spark, products, edges, table)
    assert _rows(after) == sorted([
        (1, 4, 31.0, 0), (1, 9, 3.0, 0), (2, 4, 5.0, 0), (5, 5, 1.0, 0), (5, 5, 1.0, 0), (6, 6, 1.0, 0),
        (7, 4, 0.0, 0), (1, 4, 2.0, 1), (1, 4, 2.0, 1), (3, 3, 3.0, 2),
    ])
    rerun = materials.material_requirements_job(spark, products, edges, table)
    assert _rows(rerun) == _rows(after)


def test_failed_explosion_leaves_the_table(spark, workdir, database):
    products, edges, table = _composition_inputs(spark, workdir, database, edges_extra=[("4", "1", 1.0)])
    before = _rows(spark.table(table))
    with pytest.raises(Exception, match="cycle"):
        materials.material_requirements_job(spark, products, edges, table)
    assert _rows(spark.table(table)) == before


def test_non_integer_leaf_is_refused(spark, workdir, database):
    products, edges, table = _composition_inputs(spark, workdir, database, edges_extra=[("7", "x-1", 1.0)])
    with pytest.raises(materials.NonIntegerId, match="x-1"):
        materials.material_requirements_job(spark, products, edges, table)


def test_slice_replace_with_nothing_empties_the_slice(spark, workdir, database):
    _, _, table = _composition_inputs(spark, workdir, database)
    empty = spark.createDataFrame([], COMPOSITION_SCHEMA).drop("pt")
    replace_partition(empty, table, "pt", 0)
    assert _rows(spark.table(table)) == [(1, 4, 2.0, 1), (1, 4, 2.0, 1), (3, 3, 3.0, 2)]
    replace_partition(empty, table, "pt", 2)
    assert _rows(spark.table(table)) == [(1, 4, 2.0, 1), (1, 4, 2.0, 1)]


def test_upsert_by_root_keeps_other_products(spark, workdir, database):
    products, edges, table = _composition_inputs(spark, workdir, database)
    once = materials.upsert_composition_by_root(spark, products, edges, table)
    assert (42, 4, 1.0, 0) in _rows(once) and (1, 4, 99.0, 0) not in _rows(once)
    twice = materials.upsert_composition_by_root(spark, products, edges, table)
    assert _rows(twice) == _rows(once)


def test_change_report(spark):
    stored = spark.createDataFrame([(1, 4, 31.0, 0), (1, 9, 2.0, 0), (42, 4, 1.0, 0), (2, 4, 7.0, 1)],
                                   COMPOSITION_SCHEMA)
    report = {(r[0], r[1]): r[4] for r in
              materials.composition_change_report(bom_products(spark), bom_edges(spark), stored).collect()}
    assert report == {(1, 4): "same", (1, 9): "changed", (42, 4): "removed", (2, 4): "added",
                      (5, 5): "added", (6, 6): "added", (7, 4): "added"}


def test_stop_before_publishing_can_be_rerun(spark, database):
    table = f"{database}.sliced"
    prior = [(1, 1, 1.0, 0), (2, 2, 2.0, 1)]
    spark.createDataFrame(prior, COMPOSITION_SCHEMA).write.partitionBy("pt").saveAsTable(table)
    new = spark.createDataFrame([(5, 5, 5.0, 1)], COMPOSITION_SCHEMA).drop("pt")

    def stop(_rows):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        replace_partition(new, table, "pt", 1, check=stop)
    assert _rows(spark.table(table)) == prior
    replace_partition(new, table, "pt", 1)
    assert _rows(spark.table(table)) == [(1, 1, 1.0, 0), (5, 5, 5.0, 1)]
    replace_partition(new, table, "pt", 7)
    assert _rows(spark.sql(f"SELECT * FROM {table} WHERE pt = 7")) == [(5, 5, 5.0, 7)]


def test_missing_tables_are_created_and_wrong_rows_refused(spark, database):
    rows = spark.createDataFrame([(1, 1, 1.0, 3)], COMPOSITION_SCHEMA)
    replace_table(rows, f"{database}.plain")
    replace_partition(rows.drop("pt"), f"{database}.sliced", "pt", 3)
    assert _rows(spark.table(f"{database}.plain")) == _rows(spark.table(f"{database}.sliced")) == [(1, 1, 1.0, 3)]
    with pytest.raises(ValueError, match="partitioned"):
        replace_table(rows, f"{database}.sliced")
    with pytest.raises(ValueError, match="not partitioned"):
        replace_partition(rows.drop("pt"), f"{database}.plain", "pt", 3)
    with pytest.raises(ValueError, match="composition_num double"):
        replace_table(rows.drop("composition_num"), f"{database}.plain")
