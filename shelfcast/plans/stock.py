"""Stock on hand against what forecasts and bills of materials need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import small_side
from shelfcast.plans.materials import as_bigint, check_integer_ids, composition_rows
from shelfcast.scratch import materialize


def on_hand(stock: DataFrame) -> DataFrame:
    """Units per (composition_id, pt); units not counted yet are 0, negative ones subtract."""
    return stock.groupBy("composition_id", "pt").agg(F.sum(F.coalesce("units", F.lit(0.0))).alias("on_hand"))


def material_shortfall(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Materials whose forecast demand exceeds the stock of the same ``pt``, with the shortage.

    ``demand`` has (composition_id as text, pt, demand). Zero-padded ids add to their
    number; an id that is not an integer fails the run.
    """
    text = F.col("composition_id")
    rows = demand.select(as_bigint(text).alias("composition_id"), "pt", "demand", text.alias("composition_text"))
    rows = check_integer_ids(materialize(rows, "material-demand"))
    needed = rows.groupBy("composition_id", "pt").agg(F.sum("demand").alias("demand"))
    held = F.coalesce("on_hand", F.lit(0.0))
    return (
        needed.join(on_hand(stock), ["composition_id", "pt"], "left")
        .select("composition_id", "pt", "demand", held.alias("on_hand"), (F.col("demand") - held).alias("shortage"))
        .where("demand > on_hand")
    )


def buildable_units(products: DataFrame, explosion: DataFrame, stock: DataFrame) -> DataFrame:
    """How many units of each product its ``pt``'s stock is enough for, and the leaf that sets the limit.

    Each product is taken alone. Needs of zero or less are ignored; a product without
    other needs has NULL in both columns.
    """
    catalog = products.select(F.col("id").alias("product_id"), "pt").dropDuplicates(["product_id"])
    rows = composition_rows(catalog.select(F.col("product_id").alias("id")), explosion)
    rows = check_integer_ids(materialize(rows, "unit-needs")).drop("pt")
    needs = rows.groupBy("product_id", "composition_id").agg(F.sum("composition_num").alias("need")).where("need > 0")
    # Many products share a material, so the stock is broadcast when it is small.
    held = small_side(on_hand(stock))
    units = F.greatest(F.coalesce("on_hand", F.lit(0.0)), F.lit(0.0)) / F.col("need")
    limits = (
        needs.join(catalog, "product_id").join(held, ["composition_id", "pt"], "left")
        .select("product_id", "composition_id", units.alias("units"))
        .groupBy("product_id")
        .agg(F.min("units").alias("buildable"), F.min_by("composition_id", "units").alias("limiting_id"))
    )
    return catalog.join(limits, "product_id", "left").select("product_id", "pt", "buildable", "limiting_id")
