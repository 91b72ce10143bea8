"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).

    ``links`` has columns (a, b) of long ids, in any direction and repeated at will.
    Each round lets every node point to its smallest neighbour, follows the pointers to
    their ends, merges each tree into one node and drops the links inside it. Dense
    groups vanish in the first round, and what is left shrinks by half or more. Minima
    are aggregated before each shuffle, so a hub with a large share of all links never
    gathers its neighbours in one task. All tables between steps lie in the checkpoint
    folder, so a lost executor costs one step at most.
    """
    rest = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    found: DataFrame | None = None
    while rest.limit(1).count():
        ends = rest.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
        trees = _roots(
            ends.groupBy(F.col("x.a").alias("node")).agg(F.min("x.b").alias("least")).select("node", F.least("node", "least").alias("root"))
        )
        for end in ("a", "b"):
            rest = rest.join(trees.toDF(end, "root"), end).drop(end).withColumnRenamed("root", end)
        rest = materialize(rest.where("a <> b").select("a", "b").distinct(), "links")
        if found is None:
            found = trees
        else:
            later = trees.toDF("root", "next")
            found = materialize(
                found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "found"
            )
    if found is None:
        found = rest.toDF("node", "root")
    return found.select("node", F.col("root").alias("component"))


def _roots(pointers: DataFrame) -> DataFrame:
    """Where the pointers (node, root) of a forest end, each pointing to a node no larger."""
    now = materialize(pointers.withColumn("moved", F.lit(True)), "pointers")
    while now.where("moved").limit(1).count():
        ahead = now.select(F.col("node").alias("root"), F.col("root").alias("next"))
        now = materialize(
            now.drop("moved").join(ahead, "root").select("node", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved")),
            "pointers",
        )
    return now.select("node", "root")
