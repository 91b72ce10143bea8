"""Net requirements: what to make and what to buy once stock is used at every level of the BOM.

A node's gross requirement is its own forecast plus what its parents need of it. Stock covers
that first, and only the rest is passed on to its components. So a node can be netted only
after all its parents. Nodes are therefore planned by their level, the longest way from a
catalog product to them: one pass for each level, over all nodes of that level and all ``pt`` at once.
Needs of nodes further down wait in a table partitioned by level, of which each pass reads its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.bom import bom_edges, bom_roots, walk_levels
from shelfcast.operators.joins import small_side
from shelfcast.plans.forecast import ForecastParams, check_finite, sales_forecast
from shelfcast.plans.stock import on_hand
from shelfcast.scratch import materialize, scratch_path
from shelfcast.sources.catalog import replace_table
from shelfcast.sources.tables import read_bom_edges, read_products, read_sales, read_stock

NEED_SCHEMA = "node_id string, pt int, units double, level int"
PLAN_SCHEMA = "node_id string, pt int, gross double, on_hand double, net double, level int"


def node_levels(products: DataFrame, edges: DataFrame) -> DataFrame:
    """(node_id, level, make) of every node that the catalog reaches.

    ``level`` is the number of edges on the longest way to it, ``make`` tells whether it has
    components. All products are walked as one root, so a level holds each node once. Fails
    like the explosion on reachable cycles and on reachable edges without a child or quantity.
    """
    roots = bom_roots(products).withColumn("product_id", F.lit("catalog"))
    return (
        walk_levels(roots, bom_edges(edges)).groupBy("node_id")
        .agg(F.max("depth").alias("level"), (~F.max("is_leaf")).alias("make"))
    )


def net_requirements(forecast: DataFrame, products: DataFrame, edges: DataFrame, stock: DataFrame) -> DataFrame:
    """(node_id, pt, gross, on_hand, net, make) of every node that a forecast series of that ``pt`` reaches.

    ``net`` is what ``on_hand`` leaves of ``gross``, at least 0. Nodes are exact texts and stock
    belongs to the plain decimal text of its id. Repeated forecast rows of a series count once,
    repeated edge rows each count.
    """
    spark: SparkSession = forecast.sparkSession
    levels = materialize(node_levels(products, edges), "node-levels")
    size = levels.agg(F.count("*").alias("nodes"), F.max("level").alias("deepest")).first()
    levels = small_side(levels, rows=size["nodes"])
    follow = bom_edges(edges).select(
        F.col("product_id").alias("parent_id"), F.col("composition_id").alias("node_id"), F.col("composition_num").alias("num")
    )
    follow = small_side(materialize(follow.join(levels.drop("make"), "node_id"), "levelled-edges"))
    held = on_hand(stock).select(F.col("composition_id").cast("string").alias("node_id"), "pt", "on_hand")
    held = materialize(held, "on-hand")

    needs, plans = scratch_path(spark, "needs"), scratch_path(spark, "net-requirements")
    series = forecast.dropDuplicates(["product_id", "pt"]).select(
        F.col("product_id").cast("string").alias("node_id"), "pt", F.col("prediction").alias("units")
    )
    series.join(levels.drop("make"), "node_id").write.partitionBy("level").parquet(f"{needs}/after=start")
    for level in range((size["deepest"] or 0) + 1):
        due = spark.read.schema(NEED_SCHEMA).parquet(needs).where(F.col("level") == level)
        stocked = F.coalesce("on_hand", F.lit(0.0))
        due.groupBy("node_id", "pt").agg(F.sum("units").alias("gross")).join(held, ["node_id", "pt"], "left").select(
            "node_id", "pt", "gross", stocked.alias("on_hand"), F.greatest(F.col("gross") - stocked, F.lit(0.0)).alias("net")
        ).write.parquet(f"{plans}/level={level}")
        planned = spark.read.parquet(f"{plans}/level={level}").select(F.col("node_id").alias("parent_id"), "pt", "net")
        planned.join(follow, "parent_id").groupBy("node_id", "pt", "level").agg(
            F.sum(F.col("net") * F.col("num")).alias("units")
        ).write.partitionBy("level").parquet(f"{needs}/after={level}")
    planned = spark.read.schema(PLAN_SCHEMA).parquet(plans).drop("level")
    return planned.join(levels.drop("level"), "node_id").select("node_id", "pt", "gross", "on_hand", "net", "make")


def net_requirements_job(
    spark: SparkSession, product_source, sales_source, edge_source, stock_source, table: str, params: ForecastParams
) -> DataFrame:
    """Forecast every product, net the forecast against stock, and make the result the content of ``table``.

    A missing table is created. A run that fails, also because a forecast is not finite,
    leaves it as it was. Returns the table read back.
    """
    products = read_products(spark, product_source)
    edges, stock = read_bom_edges(spark, edge_source), read_stock(spark, stock_source)
    forecast = materialize(sales_forecast(products, read_sales(spark, sales_source), params), "forecast")
    check_finite(forecast)
    replace_table(net_requirements(forecast, products, edges, stock), table)
    return spark.table(table)
