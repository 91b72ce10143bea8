"""Defects of the BOM edge list, found before any explosion runs.

Two graph questions are answered with iterative DataFrame joins, each round written to
the checkpoint folder:

* which nodes the catalog reaches: a breadth-first search over nodes (not paths), so it
  ends after at most as many rounds as the longest shortest path, cycles included;
* which edges lie on a cycle of two or more nodes: those inside a strongly connected
  component. Nodes without incoming or without outgoing edges are on no cycle and are
  trimmed away, which soon leaves nothing of an ordinary BOM. In what remains every node
  has a random label and learns the largest one among the nodes above it and among those
  below it. If these are equal, it lies on a cycle with the nodes of those labels. An edge
  whose ends have learnt different labels is on no cycle. The others go into the next
  turn with new labels; about as many turns are needed as halvings of the longest path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.scratch import materialize, scratch_path

#: Random labels of a node. More of them decide more edges in a turn.
LABELS = 4

PROBLEMS = ["null_parent", "null_child", "null_quantity", "self_edge", "repeated", "cycle"]


def _proper_edges(edges: DataFrame) -> DataFrame:
    """Distinct non-self edges with both ends present, as (parent_id, child_id)."""
    return (
        edges.filter(
            F.col("product_id").isNotNull()
            & F.col("composition_id").isNotNull()
            & (F.col("product_id") != F.col("composition_id"))
        )
        .select(F.col("product_id").alias("parent_id"), F.col("composition_id").alias("child_id"))
        .distinct()
    )


def _write_round(df: DataFrame, base: str, index: int) -> DataFrame:
    path = f"{base}/round={index}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reachable_nodes(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ``node_id`` reachable from ``roots.node_id`` (each root reaches itself).

    Further columns of ``roots`` keep searches apart: each of their values has its own nodes.
    """
    spark: SparkSession = roots.sparkSession
    base = scratch_path(spark, "bom-reach")
    follow = materialize(_proper_edges(edges), "bom-edge-pairs")
    frontier = _write_round(roots.distinct(), base, 0)
    index = 0
    while True:
        seen = spark.read.schema(frontier.schema).parquet(base)
        step = (
            frontier.join(follow, frontier["node_id"] == follow["parent_id"])
            .select(*[F.col("child_id" if c == "node_id" else c).alias(c) for c in roots.columns])
            .distinct()
            .join(seen, roots.columns, "left_anti")
        )
        index += 1
        frontier = _write_round(step, base, index)
        if frontier.limit(1).count() == 0:
            break
    return spark.read.schema(frontier.schema).parquet(base).select(*roots.columns)


def _trimmed(edges: DataFrame) -> DataFrame:
    """``edges`` without those whose parent has no parent or whose child has no child."""
    has_out = edges.select(F.col("parent_id").alias("node")).distinct()
    has_in = edges.select(F.col("child_id").alias("node")).distinct()
    return edges.join(has_out, edges["child_id"] == has_out["node"], "left_semi").join(
        has_in, edges["parent_id"] == has_in["node"], "left_semi"
    )


def _largest_labels(edges: DataFrame, turn: int) -> DataFrame:
    """(node, above, below): the largest labels among all nodes from which edges lead to a node, or to which they lead from it.

    The node itself counts, too. A round passes labels on along the edges. It also takes
    over the labels of a node further away, whose distance doubles each round, so that long
    paths take few rounds.
    """
    both = F.explode(F.array(
        F.struct(F.lit(True).alias("up"), F.col("parent_id").alias("source"), F.col("child_id").alias("target")),
        F.struct(F.lit(False).alias("up"), F.col("child_id").alias("source"), F.col("parent_id").alias("target")),
    ))
    ways = materialize(edges.select(both.alias("way")).select("way.*"), "bom-ways")
    names = [f"label{i}" for i in range(LABELS)]
    nodes = ways.select("up", F.explode(F.array("source", "target")).alias("node")).distinct()
    first = ways.groupBy("up", F.col("target").alias("node")).agg(F.max("source").alias("far"))
    now = materialize(
        nodes.join(first, ["up", "node"], "left").select(
            "up", "node", F.coalesce("far", "node").alias("far"),
            *[F.xxhash64("node", F.lit(turn * LABELS + i)).alias(x) for i, x in enumerate(names)],
        ),
        "bom-labels",
    )
    moved = True
    while moved:
        sources = now.withColumnRenamed("node", "source").drop("far")
        passed = ways.join(sources, ["up", "source"]).groupBy("up", F.col("target").alias("node")).agg(*[F.max(x).alias(f"passed_{x}") for x in names])
        ahead = now.select("up", F.col("node").alias("far"), F.col("far").alias("next"), *[F.col(x).alias(f"far_{x}") for x in names])
        best = {x: F.greatest(x, f"passed_{x}", f"far_{x}") for x in names}
        changed = reduce(Column.__or__, [best[x] > F.col(x) for x in names])
        now = materialize(
            now.join(ahead, ["up", "far"]).join(passed, ["up", "node"], "left")
            .select("up", "node", F.col("next").alias("far"), *[best[x].alias(x) for x in names], changed.alias("moved")),
            "bom-labels",
        )
        moved = bool(now.where("moved").limit(1).count())
        now = now.drop("moved")
    labels = F.array(*names)
    return now.groupBy("node").agg(F.max(F.when(F.col("up"), labels)).alias("above"), F.max(F.when(~F.col("up"), labels)).alias("below"))


def cycle_edges(edges: DataFrame) -> DataFrame:
    """Distinct (parent_id, child_id) of edges on a directed cycle through 2+ distinct nodes."""
    rest = materialize(_proper_edges(edges), "bom-cycle-edges")
    found, size, turn = rest.limit(0), rest.count(), 0
    while size:
        core = materialize(_trimmed(rest), "bom-cycle-core")
        left = core.count()
        if left <= 0.9 * size:
            rest, size = core, left
            continue
        known = materialize(_largest_labels(core, turn).select("node", F.struct("above", "below").alias("known")), "bom-known")
        split = materialize(
            core.join(known.toDF("parent_id", "known"), "parent_id").join(known.toDF("child_id", "other"), "child_id")
            .where("known = other").select("parent_id", "child_id", (F.col("known.above") == F.col("known.below")).alias("looped")),
            "bom-cycle-split",
        )
        found = found.union(split.where("looped").drop("looped"))
        rest, turn = split.where("not looped").drop("looped"), turn + 1
        size = rest.count()
    return found


def bom_edge_check(products: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per group of identical edge rows and problem, with its reachability.

    Problems: null_parent, null_child, null_quantity, self_edge, repeated (2+ identical
    rows), cycle. ``reachable`` tells whether a catalog product reaches the parent.
    """
    roots = products.select(F.col("id").cast("string").alias("node_id"))
    reached = reachable_nodes(roots, edges).select(F.col("node_id").alias("reached_id"), F.lit(True).alias("hit"))
    on_cycle = cycle_edges(edges).select(
        F.col("parent_id").alias("cycle_parent"), F.col("child_id").alias("cycle_child"), F.lit(True).alias("looped")
    )
    groups = edges.groupBy("product_id", "composition_id", "composition_num").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    parent, child = F.col("product_id"), F.col("composition_id")
    flagged = groups.join(
        on_cycle, (parent == on_cycle["cycle_parent"]) & (child == on_cycle["cycle_child"]), "left"
    ).join(reached, parent == reached["reached_id"], "left")
    problems = F.array(
        F.when(parent.isNull(), "null_parent"),
        F.when(child.isNull(), "null_child"),
        F.when(F.col("composition_num").isNull(), "null_quantity"),
        F.when(parent == child, "self_edge"),
        F.when(F.col("occurrences") >= 2, "repeated"),
        F.when(F.col("looped"), "cycle"),
    )
    return (
        flagged.select(
            "product_id",
            "composition_id",
            "composition_num",
            F.explode(problems).alias("problem"),
            "occurrences",
            F.coalesce(F.col("hit"), F.lit(False)).alias("reachable"),
        )
        .filter(F.col("problem").isNotNull())
    )
