"""A material requirements run that broken bills of materials can't stop.

Products whose bill of materials is sound get new rows. Products that reach something
broken keep the rows they had, and the result says what is broken. Defects are followed
upwards from where they are, once for each kind and node, not downwards from each product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.bom import bom_edges, parent_nodes
from shelfcast.operators.bom_check import cycle_edges, reachable_nodes
from shelfcast.operators.joins import small_side
from shelfcast.plans.materials import BOM_SLICE, as_bigint, new_slice_rows
from shelfcast.scratch import materialize
from shelfcast.sources.catalog import replace_partition
from shelfcast.sources.tables import read_bom_edges, read_composition_rows, read_products

DEFECTS = ["null_child", "null_quantity", "cycle", "bad_id"]


def defective_nodes(edges: DataFrame) -> DataFrame:
    """(problem, node_id): parents of edges without child or quantity, nodes on cycles, leaves that are not integers."""
    follow = bom_edges(edges)
    parents = parent_nodes(follow)
    parent, child = F.col("product_id"), F.col("composition_id")
    texts = follow.where(child.isNotNull() & as_bigint(child).isNull()).select(child.alias("node_id")).distinct()
    found = {
        "null_child": follow.where(child.isNull()).select(parent.alias("node_id")),
        "null_quantity": follow.where(F.col("composition_num").isNull()).select(parent.alias("node_id")),
        "cycle": cycle_edges(edges).select(F.col("parent_id").alias("node_id")),
        "bad_id": texts.join(parents, F.col("node_id") == F.col("parent_id"), "left_anti"),
    }
    return reduce(DataFrame.union, [found[name].select(F.lit(name).alias("problem"), "node_id") for name in DEFECTS]).distinct()


def product_defects(products: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per distinct catalog id, with a flag for each kind of defect that it reaches."""
    upwards = edges.select(F.col("composition_id").alias("product_id"), F.col("product_id").alias("composition_id"))
    touched = reachable_nodes(defective_nodes(edges), upwards)
    flags = touched.groupBy("node_id").agg(*[F.max(F.col("problem") == name).alias(name) for name in DEFECTS])
    ids = products.select(F.col("id").alias("product_id")).distinct()
    return ids.join(flags, F.col("product_id").cast("string") == F.col("node_id"), "left").select(
        "product_id", *[F.coalesce(name, F.lit(False)).alias(name) for name in DEFECTS]
    )


def bom_release_job(spark: SparkSession, product_source, edge_source, table: str) -> DataFrame:
    """Publish the leaf quantities of all sound products in slice 0 of the composition ``table``.

    Broken products keep their earlier rows of that slice, rows of ids outside the catalog go,
    and other slices stay. A missing table is created. Returns for each product its defects,
    and the number and total of its rows after the run.
    """
    products, edges = read_products(spark, product_source), read_bom_edges(spark, edge_source)
    defects = materialize(product_defects(products, edges), "product-defects")
    is_broken = reduce(lambda a, b: a | b, [F.col(name) for name in DEFECTS])
    broken = small_side(defects.where(is_broken).select("product_id"))
    sound = products.join(broken, products["id"] == broken["product_id"], "left_anti")
    rows = new_slice_rows(sound, edges, BOM_SLICE)
    if spark.catalog.tableExists(table):
        earlier = read_composition_rows(spark, table).where(F.col("pt") == BOM_SLICE)
        rows = rows.unionByName(earlier.join(broken, "product_id", "left_semi"))
    replace_partition(rows.drop("pt"), table, "pt", BOM_SLICE)
    written = spark.table(table).where(F.col("pt") == BOM_SLICE).groupBy("product_id").agg(
        F.count("*").alias("row_count"), F.sum("composition_num").alias("total")
    )
    return defects.join(written, "product_id", "left").select(
        "product_id", *DEFECTS, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), F.coalesce("total", F.lit(0.0)).alias("total")
    )
