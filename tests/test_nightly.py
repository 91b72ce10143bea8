import pytest
from fixtures import AS_OF, bom_edges, bom_products, forecast_sales

from shelfcast.plans.forecast import ForecastParams
from shelfcast.plans.nightly import PlanningTables, nightly_planning_job
from shelfcast.sources.tables import STOCK_SCHEMA


def test_nightly_run_publishes_three_tables(spark, database):
    names = ["products", "sales", "edges", "stock", "report", "composition", "shortage"]
    tables = PlanningTables(*[f"{database}.{name}" for name in names])
    bom_products(spark, [2]).write.saveAsTable(tables.products)
    forecast_sales(spark).write.saveAsTable(tables.sales)
    bom_edges(spark).write.saveAsTable(tables.edges)
    spark.createDataFrame([(4, 0, 30.0)], STOCK_SCHEMA).write.saveAsTable(tables.stock)
    # Product 2 is forecast at 7 units, each of which needs 5 of material 4.
    written = {tuple(r) for r in nightly_planning_job(spark, tables, ForecastParams(as_of=AS_OF), "t").collect()}
    assert written == {("shell_task_info", 0, 1, 7.0), ("composition", 0, 1, 5.0), ("material_shortage", 0, 1, 5.0)}
    assert tuple(spark.table(tables.shortage).first()) == (4, 0, 35.0, 30.0, 5.0)


def test_no_table_changes_if_one_target_is_unfit(spark, database):
    names = ["products", "sales", "edges", "stock", "report", "composition", "shortage"]
    tables = PlanningTables(*[f"{database}.{name}" for name in names])
    bom_products(spark, [2]).write.saveAsTable(tables.products)
    forecast_sales(spark).write.saveAsTable(tables.sales)
    bom_edges(spark).write.saveAsTable(tables.edges)
    spark.createDataFrame([], STOCK_SCHEMA).write.saveAsTable(tables.stock)
    nightly_planning_job(spark, tables, ForecastParams(as_of=AS_OF), "first")
    spark.sql(f"DROP TABLE {tables.composition}")
    spark.createDataFrame([(1, 2, 3.0, 0)], "product_id long, composition_id long, composition_num double, pt int").write.saveAsTable(
        tables.composition
    )
    with pytest.raises(ValueError, match="not partitioned by pt"):
        nightly_planning_job(spark, tables, ForecastParams(as_of=AS_OF), "second")
    assert {r.shell_task_id for r in spark.table(tables.report).collect()} == {"first"}
    assert spark.table(tables.composition).count() == 1
