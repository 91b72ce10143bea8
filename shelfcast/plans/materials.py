"""The material requirements run and the sinks of the composition table.

``composition`` holds, per slice ``pt``, rows ``(root product, leaf, units per root
unit)``. The BOM run owns slice 0; other slices belong to other writers and are kept
untouched. It is a catalog table partitioned by ``pt``: the new rows are written first
and published in one step, so a failed run leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.bom import bom_explosion
from shelfcast.scratch import materialize
from shelfcast.sources.catalog import replace_partition
from shelfcast.sources.tables import read_bom_edges, read_composition_rows, read_products

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
BOM_SLICE = 0


class NonIntegerId(ValueError):
    """A BOM id text cannot be stored as a bigint."""


def as_bigint(text: Column) -> Column:
    """The number an id text holds, NULL if it is not an integer."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def composition_rows(products: DataFrame, explosion: DataFrame, slice_value: int = BOM_SLICE) -> DataFrame:
    """Table rows of an explosion: one per catalog row and leaf, ids as bigint.

    A catalog id listed twice gives its rows twice. A zero-padded leaf text reads as the
    same number as the plain one. Ids that are not integers give NULL here and are
    rejected by ``check_integer_ids``.
    """
    catalog = products.select(F.col("id"), F.col("id").cast("string").alias("root_text"))
    joined = catalog.join(explosion, catalog["root_text"] == explosion["product_id"])
    return joined.select(
        catalog["id"].alias("product_id"),
        as_bigint(F.col("composition_id")).alias("composition_id"),
        F.col("composition_num"),
        F.lit(int(slice_value)).alias("pt"),
        F.col("composition_id").alias("composition_text"),
    )


def check_integer_ids(rows: DataFrame) -> DataFrame:
    """Fail naming sample texts if a leaf id is not an integer; return the storable columns."""
    bad = rows.filter(F.col("composition_id").isNull()).select("composition_text").limit(5).collect()
    if bad:
        raise NonIntegerId(
            "leaf ids that are not integers: " + ", ".join(repr(r[0]) for r in bad)
        )
    return rows.drop("composition_text")


def new_slice_rows(products: DataFrame, edges: DataFrame, slice_value: int) -> DataFrame:
    """Explode, convert and check; the rows are materialised once before any write."""
    rows = composition_rows(products, bom_explosion(products, edges), slice_value)
    rows = materialize(rows, "composition-rows")
    return check_integer_ids(rows)


def replace_composition_slice(
    spark: SparkSession,
    product_source,
    edge_source,
    table: str,
    slice_value: int = BOM_SLICE,
) -> DataFrame:
    """Replace slice ``slice_value`` of the composition table with a fresh explosion.

    Every other slice is kept as it is; an empty explosion empties the slice. A missing
    table is created. Returns the table read back.
    """
    products = read_products(spark, product_source)
    edges = read_bom_edges(spark, edge_source)
    rows = new_slice_rows(products, edges, slice_value)
    replace_partition(rows.drop("pt"), table, "pt", slice_value)
    return spark.table(table)


def material_requirements_job(
    spark: SparkSession, product_source, edge_source, table: str
) -> DataFrame:
    """The whole BOM run: explode every catalog product and replace slice 0."""
    return replace_composition_slice(spark, product_source, edge_source, table, BOM_SLICE)


def upsert_composition_by_root(
    spark: SparkSession, product_source, edge_source, table: str
) -> DataFrame:
    """Merge a BOM run into slice 0 root by root.

    Slice-0 rows of products that are not in the catalog are kept; those of catalog
    products are replaced by the new rows. Running it twice gives the same table.
    """
    products = read_products(spark, product_source)
    edges = read_bom_edges(spark, edge_source)
    rows = new_slice_rows(products, edges, BOM_SLICE)
    prior = read_composition_rows(spark, table)
    catalog_ids = products.select(F.col("id").alias("catalog_id")).distinct()
    prior_slice = prior.filter(F.col("pt") == BOM_SLICE)
    kept = prior_slice.join(catalog_ids, prior_slice["product_id"] == catalog_ids["catalog_id"], "left_anti")
    merged = kept.unionByName(rows)
    replace_partition(merged.drop("pt"), table, "pt", BOM_SLICE)
    return spark.table(table)


def composition_change_report(
    products: DataFrame, edges: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compare stored slice 0 with a fresh explosion, per (product_id, composition_id).

    ``change`` is 'added', 'removed', 'changed' (relative difference above 1e-9) or
    'same'. Nothing is written.
    """
    old = (
        stored.filter(F.col("pt") == BOM_SLICE)
        .groupBy("product_id", "composition_id")
        .agg(F.sum("composition_num").alias("old_num"))
    )
    explosion = bom_explosion(products, edges)
    new = (
        explosion.select(
            as_bigint(F.col("product_id")).alias("product_id"),
            as_bigint(F.col("composition_id")).alias("composition_id"),
            "composition_num",
        )
        .groupBy("product_id", "composition_id")
        .agg(F.sum("composition_num").alias("new_num"))
    )
    joined = old.join(new, ["product_id", "composition_id"], "full_outer")
    old_num, new_num = F.col("old_num"), F.col("new_num")
    change = (
        F.when(old_num.isNull(), "added")
        .when(new_num.isNull(), "removed")
        .when(F.abs(new_num - old_num) > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(old_num)), "changed")
        .otherwise("same")
    )
    return joined.select("product_id", "composition_id", "old_num", "new_num", change.alias("change"))
