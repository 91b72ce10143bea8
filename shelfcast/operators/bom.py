"""Bill-of-materials explosion: from every catalog product down to its leaf materials.

``quantity(root, leaf)`` is the sum over all root-to-leaf paths of the product of the
edge quantities. Ids are compared as exact text ('007' is not '7'); self-edges are not
followed; repeated edge rows each count; zero and negative quantities pass through.

All roots are expanded together, one level per iteration: the frontier
``(root, node, quantity, paths)`` is joined with the edges on ``node = parent`` and
re-aggregated by ``(root, child)``, so paths that meet at a shared sub-assembly are
merged instead of being walked again. The edge list is broadcast when a bounded count
shows it is small, so a sub-assembly reached by many roots does not funnel their rows
into one task; otherwise the join shuffles and adaptive execution splits skewed
partitions. Each level is written as a Parquet table under the
session's checkpoint folder and read back, which cuts the lineage, lets a lost executor
recover from the written level, and gives a cheap check per level. The number of Spark
jobs is proportional to the depth of the graph, not to the number of products.

The walk fails, naming sample nodes, when it reaches an edge with a NULL child or a NULL
quantity, and when it reaches a cycle of two or more nodes. Cycles are looked for among
the nodes reached each time the depth doubles, and the error names edges on them; a walk
without one goes on to its end, however deep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.bom_check import cycle_edges
from shelfcast.operators.joins import small_side
from shelfcast.scratch import materialize, scratch_path

#: Depth at which the walk first looks for a cycle; the next looks are at twice the depth.
FIRST_CYCLE_CHECK = 128

LEVEL_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("paths", T.LongType()),
        T.StructField("is_leaf", T.BooleanType()),
        T.StructField("defect", T.BooleanType()),
        T.StructField("depth", T.IntegerType()),
    ]
)

PATH_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("path", T.ArrayType(T.StringType())),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("is_leaf", T.BooleanType()),
        T.StructField("defect", T.BooleanType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


class BomDefect(ValueError):
    """A reachable edge has a NULL child or a NULL quantity."""


class BomCycle(RuntimeError):
    """The walk reached a cycle of two or more nodes."""


def bom_edges(edges: DataFrame) -> DataFrame:
    """Edges the explosion follows: parent present and not a self-edge (exact text).

    Rows with a NULL child or quantity are kept so that the walk fails if it reaches them.
    """
    parent = F.col("product_id")
    child = F.col("composition_id")
    return edges.filter(parent.isNotNull() & (child.isNull() | (child != parent)))


def bom_roots(products: DataFrame) -> DataFrame:
    """Every distinct catalog id as decimal text, holding one unit of itself at depth 0."""
    ids = products.select(F.col("id").cast("string").alias("product_id")).distinct()
    return ids.select(
        "product_id",
        F.col("product_id").alias("node_id"),
        F.lit(1.0).alias("quantity"),
        F.lit(0).alias("depth"),
    )


def parent_nodes(edges: DataFrame) -> DataFrame:
    """Distinct parent texts of the followed edges: the nodes that are not leaves."""
    return edges.select(F.col("product_id").alias("parent_id")).distinct()


def _with_leaf_flag(rows: DataFrame, node: str, parents: DataFrame) -> DataFrame:
    """Add ``is_leaf``: the node in column ``node`` is not among ``parents``."""
    known = parents.select(F.col("parent_id").alias("known_parent"))
    flagged = rows.join(known, F.col(node) == F.col("known_parent"), "left")
    return flagged.withColumn("is_leaf", F.col("known_parent").isNull()).drop("known_parent")


def _defect(child: Column, num: Column) -> Column:
    return child.isNull() | num.isNull()


def _sample(df: DataFrame, columns: list[str], n: int = 5) -> str:
    return ", ".join(str(tuple(r)) for r in df.select(*columns).limit(n).collect())


def walk_levels(
    roots: DataFrame,
    edges: DataFrame,
    stop_at: int | None = None,
    with_paths: bool = False,
    count_paths: bool = False,
) -> DataFrame:
    """Every (root, node, depth) reached, with the summed quantity over paths of that depth.

    ``roots`` has ``product_id``, ``node_id`` and ``quantity``; ``edges`` comes from
    ``bom_edges``. Without ``with_paths`` rows are merged per (root, node, depth) and
    carry ``paths``, with ``count_paths`` the number of edge-row paths merged, else NULL.
    With ``with_paths`` every path is its own row and carries ``path``, the node texts
    from root to node. ``stop_at`` ends the walk after that depth; only paths that get
    there can then fail it, and cycles are walked like any other edges. ``is_leaf`` marks
    nodes without followed edges of their own. Edges carry that flag for their child, so
    the walked rows, many of which may share a material, need no join for it.
    """
    spark: SparkSession = roots.sparkSession
    base = scratch_path(spark, "bom-paths" if with_paths else "bom-levels")
    schema = PATH_SCHEMA if with_paths else LEVEL_SCHEMA
    follow = edges.select(
        F.col("product_id").alias("parent_id"),
        F.col("composition_id").alias("child_id"),
        F.col("composition_num").alias("num"),
    )
    # One pass over the edges gives both the broadcast bound and the cycle guard: along
    # an acyclic path every edge has a different parent, so no path is longer than the
    # number of distinct parents, and a walk that goes further has met a cycle.
    sizes = follow.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("parent_id").alias("parents")).first()
    parents = small_side(parent_nodes(edges), rows=sizes["parents"])
    follow = materialize(_with_leaf_flag(follow, "child_id", parents), "bom-edges")
    follow = small_side(follow, rows=sizes["rows"])
    roots = _with_leaf_flag(roots, "node_id", parents)
    longest_acyclic = sizes["parents"]
    if with_paths:
        frontier = roots.select(
            "product_id", "node_id", F.array(F.col("node_id")).alias("path"), "quantity", "is_leaf"
        )
    else:
        paths = F.lit(1 if count_paths else None).cast("bigint").alias("paths")
        frontier = roots.select("product_id", "node_id", "quantity", paths, "is_leaf")
    level = frontier.withColumn("defect", F.lit(False))
    previous = frontier
    depth = 0
    while True:
        level.write.mode("errorifexists").parquet(f"{base}/depth={depth}")
        written = spark.read.schema(T.StructType(schema.fields[:-1])).parquet(f"{base}/depth={depth}")
        stats = written.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("defect").alias("defects"),
            F.count_if(F.size(F.array_distinct("path")) < F.size("path") if with_paths else F.lit(False)).alias("loops"),
        ).first()
        if stats["defects"] and depth == (stop_at or depth):
            bad = previous.join(
                follow.filter(_defect(F.col("child_id"), F.col("num"))),
                previous["node_id"] == follow["parent_id"],
            )
            raise BomDefect(
                "reachable BOM edges with a NULL child or quantity; (root, parent, child, "
                f"quantity): {_sample(bad, ['product_id', 'parent_id', 'child_id', 'num'])}"
            )
        if stats["rows"] == 0 or (stop_at is not None and depth >= stop_at):
            break
        looped = None
        if stop_at is None and (stats["loops"] or depth > longest_acyclic):
            looped = cycle_edges(edges)
        elif stop_at is None and depth >= FIRST_CYCLE_CHECK and depth & (depth - 1) == 0:
            reached = spark.read.schema(schema).parquet(base).select(F.col("node_id").alias("parent_id"))
            looped = cycle_edges(edges).join(reached, "parent_id", "left_semi")
            looped = looped if looped.limit(1).count() else None
        if looped is not None:
            raise BomCycle(
                f"the BOM walk met a cycle within {depth} levels; edges on a cycle "
                f"(parent, child): {_sample(looped, ['parent_id', 'child_id'])}; "
                f"sample (root, node) still walking: {_sample(written, ['product_id', 'node_id'])}"
            )
        previous = written.drop("defect", "is_leaf")
        step = written.drop("is_leaf").withColumnRenamed("defect", "met").join(follow, F.col("node_id") == F.col("parent_id"))
        depth += 1
        if stop_at is not None and depth < stop_at:
            step = step.filter(F.col("child_id").isNotNull())
        step = step.withColumn("defect", F.col("met") | _defect(F.col("child_id"), F.col("num")))
        if with_paths:
            level = step.select(
                "product_id",
                F.coalesce(F.col("child_id"), F.col("parent_id")).alias("node_id"),
                F.concat(F.col("path"), F.array(F.col("child_id"))).alias("path"),
                (F.col("quantity") * F.col("num")).alias("quantity"),
                "is_leaf",
                "defect",
            )
        else:
            level = (
                step.groupBy("product_id", F.coalesce(F.col("child_id"), F.col("parent_id")).alias("node_id"))
                .agg(
                    F.sum(F.col("quantity") * F.col("num")).alias("quantity"),
                    F.sum("paths").alias("paths"),
                    F.max("is_leaf").alias("is_leaf"),
                    F.max("defect").alias("defect"),
                )
            )
    return spark.read.schema(schema).parquet(base).drop("defect")


def bom_levels(
    products: DataFrame,
    edges: DataFrame,
    stop_at: int | None = None,
    with_paths: bool = False,
    count_paths: bool = False,
) -> DataFrame:
    """``walk_levels`` from every catalog product over the edges the explosion follows."""
    return walk_levels(bom_roots(products), bom_edges(edges), stop_at, with_paths, count_paths)


def bom_explosion(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Total units of each leaf per one unit of each catalog product: (root, leaf, quantity)."""
    leaves = bom_levels(products, edges).where("is_leaf")
    return leaves.groupBy("product_id", F.col("node_id").alias("composition_id")).agg(
        F.sum("quantity").alias("composition_num")
    )


def bom_where_used(explosion: DataFrame) -> DataFrame:
    """Per leaf: how many roots list it and the units needed for one of each root."""
    return explosion.groupBy("composition_id").agg(
        F.count(F.lit(1)).alias("root_count"), F.sum("composition_num").alias("total_num")
    )


def bom_depth(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Per root: longest root-to-leaf path, distinct leaves and number of paths."""
    leaves = bom_levels(products, edges, count_paths=True).where("is_leaf")
    return leaves.groupBy("product_id").agg(
        F.max("depth").cast("int").alias("max_depth"),
        F.countDistinct("node_id").alias("leaf_count"),
        F.sum("paths").cast("bigint").alias("path_count"),
    )


def bom_paths(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Every root-to-leaf path with the product of its edge quantities."""
    leaves = bom_levels(products, edges, with_paths=True).where("is_leaf")
    return leaves.select(
        "product_id",
        F.col("node_id").alias("composition_id"),
        "path",
        F.col("quantity").alias("composition_num"),
    )
