from fixtures import bom_edges, bom_products, forecast_products, forecast_sales

from shelfcast.__main__ import main
from shelfcast.sources.tables import COMPOSITION_SCHEMA, read_sales


def test_forecast_and_materials_commands(spark, workdir, database):
    products, sales, report = f"{database}.products", f"{workdir}/s.parquet", f"{database}.report"
    forecast_products(spark).write.saveAsTable(products)
    read_sales(spark, forecast_sales(spark)).drop("sale_date").write.parquet(sales)
    assert main(["forecast", "--products", products, "--sales", sales, "--report", report, "--step", "0.1",
                 "--iterations", "100", "--coefficient", "0.5", "--horizon", "14", "--task-id", "cli",
                 "--as-of", "2024-03-23"]) == 0
    rows = {r["sku"]: r["result"] for r in spark.table(report).collect()}
    assert rows == {"A": 42.78, "B": 7.0, "C": 0.0, " ": 0.0}

    bom_in, edges, composition = f"{workdir}/bp.parquet", f"{workdir}/e.parquet", f"{database}.composition"
    bom_products(spark).write.parquet(bom_in)
    bom_edges(spark).write.parquet(edges)
    spark.createDataFrame([(9, 9, 9.0, 1)], COMPOSITION_SCHEMA).write.partitionBy("pt").saveAsTable(composition)
    assert main(["materials", "--products", bom_in, "--edges", edges, "--composition", composition]) == 0
    table = sorted(tuple(r) for r in spark.table(composition).collect())
    assert (9, 9, 9.0, 1) in table and (1, 4, 31.0, 0) in table and len(table) == 7
