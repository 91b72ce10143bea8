"""Near-duplicate vectors by cosine, through an index of pivot permutations.

Reference vectors, the pivots, are taken from the table itself. A vector is described by
its nearest pivots in order. Two vectors are compared if their lists share at least three
pivots (or all, if there are fewer), which an inverted list for each set of three finds
without counting. The pivots
are further apart than linked vectors, so that a group of near-copies has few of its own
and its members have the others in common.

A group with a large share of the table would fill some of these lists. The sample that
pivots are chosen from shows such groups, and regions around their densest points take
them out of the lists. Smaller groups don't show in the sample but in lists that
are longer than others: a sample of the vectors in such lists gives further regions,
until no list is long, no group is behind it, or enough were found. By the angles, a vector outside a region can only have links into
it if it is within the region's radius and one linking angle of the centre; all of those
are compared with the region's members, block by block. The members of a narrow region,
within half the linking angle of its centre, are all linked to each other: they are
counted, not compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.scratch import materialize

#: Vectors that pivots are chosen from, pivots in a description, and those that two must share.
SAMPLE, NEAREST, SHARED = 1024, 10, 3
#: Linking angles between pivots, which is also the radius of a wide region.
SPACING = 1.2
#: Vectors of the sample that make a region.
CROWD = 4
#: Vectors that make a list long, and how often regions are looked for. Lists that are long after that work like others.
LONG_LIST, SEARCHES = 128, 8
#: Vectors of a region that are compared at a time.
BLOCK = 4096
#: Room for rounding where an angle decides a link without a comparison.
SLACK = 1e-9


def choose_pivots(sample: np.ndarray, angle: float) -> np.ndarray:
    """The unit vectors of ``sample`` that are over ``angle`` from all those chosen before."""
    limit, chosen = math.cos(angle), np.zeros((0, sample.shape[1]))
    for vector in sample:
        if not len(chosen) or (chosen @ vector).max() < limit:
            chosen = np.vstack([chosen, vector])
    return chosen


def choose_regions(sample: np.ndarray, angle: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres and radii of the regions that hold ``CROWD`` or more of ``sample``, the narrow ones first."""
    cosines, free = sample @ sample.T, np.ones(len(sample), bool)
    centres, radii = [], []
    for radius in (angle / 2, SPACING * angle):
        inside = cosines >= math.cos(radius)
        held = inside[:, free].sum(1)
        while held.max() >= CROWD:
            best = int(held.argmax())
            centres.append(best)
            radii.append(radius)
            gone = inside[best] & free
            free &= ~gone
            held = held - inside[:, gone].sum(1)
    return sample[centres], np.array(radii)


def unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors at length one in double precision; None if null, zero or not finite throughout."""
    units: list[np.ndarray | None] = []
    for values in column.to_pylist():
        vector = np.array(values if values else [np.nan], dtype=float)
        size = np.abs(vector).max()
        vector = vector / size if 0 < size < np.inf else vector * np.nan
        units.append(vector / np.linalg.norm(vector) if np.isfinite(vector).all() else None)
    return units


def _describe(vectors: DataFrame, pivots: np.ndarray, centres: np.ndarray, radii: np.ndarray, angle: float) -> DataFrame:
    """(vec_id, unit, region, near, lists): the region a vector lies in or null, later ones in reach, its inverted lists.

    A vector in several regions belongs to the first. Two regions are compared from the
    vectors of the later one, so ``near`` has only regions before a vector's own.
    """
    inner, reach = np.cos(radii) + SLACK, np.cos(np.minimum(radii + angle, math.pi)) - SLACK
    shared = min(SHARED, len(pivots))
    triples = np.array(list(combinations(range(min(NEAREST, len(pivots))), shared)), np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                units = unit_vectors(part.column("embedding"))
                good = [i for i, x in enumerate(units) if x is not None and len(x) == pivots.shape[1]]
                rows: list[tuple] = [(None, None, [], [])] * len(units)
                known = np.array([units[i] for i in good]).reshape(-1, pivots.shape[1])
                for i, to_pivots, to_centres in zip(good, known @ pivots.T, known @ centres.T, strict=True):
                    inside = np.flatnonzero(to_centres >= inner)
                    region = int(inside[0]) if len(inside) else None
                    near = np.flatnonzero(to_centres[:region] >= reach[:region]).tolist()
                    lists: list[int] = []
                    if region is None:
                        nearest = np.sort(np.argsort(-to_pivots, kind="stable")[:NEAREST])
                        lists = (nearest[triples] @ (len(pivots) ** np.arange(shared))).tolist()
                    rows[i] = (units[i].tobytes(), region, near, lists)
                unit, regions, near_, lists_ = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(unit, pa.binary()), pa.array(regions, pa.int32()),
                     pa.array(near_, pa.list_(pa.int32())), pa.array(lists_, pa.list_(pa.int64()))],
                    ["vec_id", "unit", "region", "near", "lists"],
                )

    return vectors.select("vec_id", "embedding").mapInArrow(
        describe, "vec_id long, unit binary, region int, near array<int>, lists array<long>"
    )


def _in_long_lists(index: DataFrame, size: int) -> np.ndarray:
    """Unit vectors of up to ``SAMPLE`` vectors in long lists, picked by a hash of their ids."""
    listed = index.select("vec_id", F.explode("lists").alias("list"))
    long = listed.groupBy("list").count().where(F.col("count") > LONG_LIST).select("list")
    ids = listed.join(long, "list", "left_semi").select("vec_id").distinct()
    picked = index.join(ids, "vec_id", "left_semi").select("vec_id", "unit").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    return np.frombuffer(b"".join(x.unit for x in picked)).reshape(-1, size)


def _first_of_each(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix, the first row that links reach from it, or -1."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for first in np.flatnonzero(linked.any(1)):
        ahead = np.array([first]) if rows[first] < 0 else np.array([], int)
        while len(ahead):
            rows[ahead] = first
            across = np.flatnonzero(linked[ahead].any(0) & (columns < 0))
            columns[across] = first
            ahead = np.flatnonzero(linked[:, across].any(1) & (rows < 0))
    return rows, columns


def _region_links(index: DataFrame, narrow: int, cosine: float) -> DataFrame:
    """(a, b, n): vectors with ``n`` links into or inside the regions, and one that those links reach.

    The first ``narrow`` regions have no links inside them here. Members and the vectors
    compared with them are dealt into blocks, and each pair of blocks is one group. A
    vector has a row for each group in which it has links.
    """
    wide = F.when(F.col("region") >= narrow, F.array("region")).otherwise(F.array().cast("array<int>"))
    member = index.where("region is not null").select("region", "vec_id", "unit", F.lit(True).alias("left"), F.lit(True).alias("own"))
    inside = index.select(F.explode(wide).alias("region"), "vec_id", "unit", F.lit(False).alias("left"), F.lit(True).alias("own"))
    outside = index.select(F.explode("near").alias("region"), "vec_id", "unit", F.lit(False).alias("left"), F.lit(False).alias("own"))
    sides = member.union(inside).union(outside)
    blocks = materialize(
        sides.groupBy("region").agg(
            *[F.ceil(F.count_if(x) / BLOCK).cast("int").alias(name) for name, x in (("lefts", F.col("left")), ("rights", ~F.col("left")))]
        ).where("lefts > 0 and rights > 0"),
        "blocks",
    )
    mine = F.pmod(F.xxhash64("vec_id"), F.when(F.col("left"), F.col("lefts")).otherwise(F.col("rights"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("left"), F.col("rights")).otherwise(F.col("lefts")) - 1)
    dealt = sides.join(F.broadcast(blocks), "region").select(
        "region", "vec_id", "unit", "left", "own", mine.alias("mine"), F.explode(others).alias("other")
    ).select(
        "region", F.when(F.col("left"), F.col("mine")).otherwise(F.col("other")).alias("row"),
        F.when(F.col("left"), F.col("other")).otherwise(F.col("mine")).alias("column"), "vec_id", "unit", "left", "own",
    )

    def compare(group: pa.Table) -> pa.Table:
        left = group.column("left").to_numpy()
        ids, own = group.column("vec_id").to_numpy(), group.column("own").to_numpy()[~left]
        units = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(len(ids), -1)
        a, b, others = ids[left], ids[~left], units[~left].T
        linked = np.zeros((len(a), len(b)), bool)
        for at in range(0, len(a), 512):
            part = slice(at, at + 512)
            # Two members of a region meet twice, once in each order.
            linked[part] = (units[left][part] @ others >= cosine) & (~own | (a[part, None] < b))
        rows, columns = _first_of_each(linked)
        n = np.concatenate([linked.sum(1), linked.sum(0)])
        found = n > 0
        return pa.table({
            "a": np.concatenate([a, b])[found], "b": a[np.concatenate([rows, columns])[found]], "n": n[found].astype(np.int64)
        })

    return dealt.groupBy("region", "row", "column").applyInArrow(compare, "a long, b long, n long")


def _verified(pairs: DataFrame, cosine: float) -> DataFrame:
    """The pairs (a, b, left, right) whose unit vectors reach ``cosine``, as (a, b)."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (
                    np.frombuffer(b"".join(batch.column(x).to_pylist())).reshape(batch.num_rows, -1) for x in ("left", "right")
                )
                linked = pa.array(np.einsum("ij,ij->i", left, right) >= cosine)
                yield batch.select(["a", "b"]).filter(linked)

    return pairs.select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Every vector with its links: (vec_id, n_links, component_id, kept).

    ``vectors`` has (vec_id, embedding). Vectors are linked if their cosine is at least
    ``cosine``. ``n_links`` counts a vector's links, ``component_id`` is the smallest id
    that links reach from it, and ``kept`` marks that one. A vector that is null, zero,
    not finite throughout, or of another length than the first pivot has no links.
    """
    angle = math.acos(cosine)
    picked = (
        vectors.where("size(embedding) > 0").select("vec_id", "embedding")
        .orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    )
    sample = [x for x in unit_vectors(picked.column("embedding").combine_chunks()) if x is not None]
    sample = [x for x in sample if len(x) == len(sample[0])]
    if not sample:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = choose_pivots(np.array(sample), SPACING * angle)
    centres, radii = choose_regions(np.array(sample), angle)
    for search in range(SEARCHES + 1):
        order = np.argsort(radii, kind="stable")  # the narrow ones first
        centres, radii = centres[order], radii[order]
        index = materialize(_describe(vectors, pivots, centres, radii, angle), "pivot-index")
        crowded = _in_long_lists(index, pivots.shape[1]) if search < SEARCHES else centres[:0]
        more, wider = choose_regions(crowded, angle) if len(crowded) else (crowded, radii[:0])
        if not len(more):
            break
        centres, radii = np.concatenate([centres, more]), np.concatenate([radii, wider])
    narrow = int((radii < angle).sum())
    balls = materialize(
        index.where(F.col("region") < narrow).groupBy("region").agg(F.count("*").alias("members"), F.min("vec_id").alias("least")), "balls"
    )
    listed = index.select("vec_id", F.explode("lists").alias("list"))
    found = (
        listed.withColumnRenamed("vec_id", "a").join(listed.withColumnRenamed("vec_id", "b"), "list").where("a < b")
        .select("a", "b").distinct()
    )
    units = index.where("region is null").select("vec_id", "unit")
    free = _verified(
        found.join(units.toDF("a", "left"), "a").join(units.toDF("b", "right"), "b"), cosine
    )
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")
    links = materialize(
        free.select(both).select("x.a", "x.b", F.lit(1).cast("long").alias("n")).union(_region_links(index, narrow, cosine)), "links"
    )
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("single"))
    inside = index.join(F.broadcast(balls), "region").select(F.col("vec_id").alias("a"), F.col("least").alias("b"))
    groups = connected_components(links.select("a", "b").union(inside))
    return (
        index.select("vec_id", "region").join(F.broadcast(balls), "region", "left")
        .join(materialize(counts, "counts"), F.col("vec_id") == F.col("node"), "left").drop("node")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(
            "vec_id",
            (F.coalesce("single", F.lit(0)) + F.coalesce(F.col("members") - 1, F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )
