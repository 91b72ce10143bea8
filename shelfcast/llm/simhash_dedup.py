"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Equal fingerprints are one entry from the start, so a text copied a million times costs
no more than one. The entries are then embedded as 32 counts, the set bits in each pair
of neighbouring bits. The Manhattan distance between two such vectors is at most the bit
distance of the fingerprints, so a range join on the vectors loses no link: with the
vector cut into ``distance`` + 4 groups of counts, two vectors within ``distance`` agree
entirely in at least four groups, and share the grid cell that these four groups span.
Members of a cell whose vectors are within the distance are verified on the fingerprints.

A thousand near-copies of one text have half a million links. To know what belongs
together it is enough to connect them, so a cell gives about one link for each member.
Cells with many members are dealt into blocks, and each two blocks are compared by
themselves, so that none gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm.components import connected_components
from shelfcast.llm.documents import numbered, utf8
from shelfcast.operators.joins import small_side
from shelfcast.scratch import materialize

SEED = 42
#: Groups of counts that a grid cell fixes.
FIXED = 4
EVEN_BITS = 0x5555555555555555
#: Members of a cell of which all pairs are tried at once, and those from which on a cell is dealt into blocks.
PAIRED, CROWD = 256, 4096


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash, signed, of a UTF-8 text over shingles of its lower-cased words.

    Shingles count as often as they occur. A bit is set if it is set in over half of
    the shingle hashes. A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxh64_intdigest(joined, SEED)]
    else:
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
        starts = [0, *(gaps[: len(words) - shingle] + 1).tolist()]
        ends = [*gaps[shingle - 1 :].tolist(), len(joined)]
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)]
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], dtype=">u8")
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keys``, all long, and the fingerprint of every document; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(x, shingle) for x in utf8(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), prints], [*keys, "fingerprint"])

    return docs.select(*keys, "text").mapInArrow(compute, ", ".join(f"{x} long" for x in (*keys, "fingerprint")))


def bit_counts(value: Column) -> Column:
    """The set bits in each of the 32 bit pairs of a long: none as 00, one as 01, two as 11.

    Written like this, the Manhattan distance of two such vectors is their bit distance.
    """
    other, low = F.shiftrightunsigned(value, 1), F.lit(EVEN_BITS)
    both, some = value.bitwiseAND(other).bitwiseAND(low), value.bitwiseOR(other).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(some)


def _cells(distance: int) -> list[int]:
    """For each choice of four groups, a mask, signed, over the counts in them."""
    groups = distance + FIXED
    bounds = [2 * round(32 * i / groups) for i in range(groups + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:], strict=False)]
    chosen = [sum(x) for x in combinations(masks, FIXED)]
    return [x - (1 << 64) if x >> 63 else x for x in chosen]


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= distance


def connecting_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints, with just enough links to connect all that are connected."""
    ends, starts = [], []
    left = np.arange(len(prints))
    while len(left):
        ahead, left = [left[:1]], left[1:]
        while ahead and len(left):
            front = ahead.pop()
            for at in range(0, len(front), 256):
                part = front[at : at + 256]
                near = _near(prints[left, None], prints[part], distance)
                reached = near.any(1)
                if reached.any():
                    ends.append(left[reached])
                    starts.append(part[near[reached].argmax(1)])
                    ahead.append(left[reached])
                    left = left[~reached]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *ends]), np.concatenate([none, *starts])


def _cell_links(cells: np.ndarray, prints: np.ndarray, counts: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the members of each cell, about as many as members at most; ``cells`` is in order."""
    starts = np.flatnonzero(np.concatenate([[True], np.diff(cells) != 0]))
    sizes = np.diff(starts, append=len(cells))
    place = np.arange(len(cells)) - np.repeat(starts, sizes)
    small = np.repeat(sizes <= PAIRED, sizes)
    later = np.where(small, np.repeat(sizes, sizes) - place - 1, 0)
    a = np.repeat(np.arange(len(cells)), later)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)
    near = _near(counts[a], counts[b], distance)
    a, b = a[near], b[near]
    near = _near(prints[a], prints[b], distance)
    a, b = a[near], b[near]
    cell = np.searchsorted(starts, a, "right") - 1
    dense = (np.bincount(cell, minlength=len(sizes)) > sizes) | (sizes > PAIRED)
    found = [(a[~dense[cell]], b[~dense[cell]])]
    for start, size in zip(starts[dense].tolist(), sizes[dense].tolist(), strict=True):
        found.append(tuple(start + x for x in connecting_links(prints[start : start + size], distance)))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def similar_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) between different fingerprints at most ``distance`` bits apart.

    ``prints`` has one row for each different value in ``fingerprint``. The links connect
    all fingerprints that a chain of such pairs connects; not every pair is among them,
    and some are there more than once.
    """
    masks = F.posexplode(F.array(*map(F.lit, _cells(distance)))).alias("grid", "mask")
    members = prints.select("fingerprint", bit_counts(F.col("fingerprint")).alias("counts"), masks)
    cell = F.xxhash64("grid", F.col("counts").bitwiseAND(F.col("mask")))
    buckets = 16 * prints.count() * len(_cells(distance)) // CROWD + 1
    placed = members.select("fingerprint", "counts", cell.alias("cell"), F.pmod(cell, F.lit(buckets)).alias("bucket"))
    crowded = materialize(
        placed.groupBy("bucket").count().where(F.col("count") > CROWD).select("bucket", F.ceil(F.col("count") / CROWD).alias("blocks")), "crowded"
    )
    dealt = placed.join(small_side(crowded), "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), own)))
    met = dealt.select("fingerprint", "counts", "cell", own.alias("own"), other.alias("other")).select(
        F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint", "counts"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, kind) for kind in (np.int64, np.uint64, np.uint64)]
        for batch in chain(batches, [None]):
            if batch is not None:
                new = (batch.column(i).to_numpy() for i in range(3))
                rest = [np.concatenate([x, y.view(x.dtype)]) for x, y in zip(rest, new, strict=True)]
            whole = len(rest[0]) if batch is None or not len(rest[0]) else int(np.searchsorted(rest[0], rest[0][-1]))
            if whole:
                a, b = _cell_links(*(x[:whole] for x in rest), distance)
                yield pa.RecordBatch.from_arrays([pa.array(rest[1][x].view(np.int64)) for x in (a, b)], ["a", "b"])
                rest = [x[whole:] for x in rest]

    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def _groups(prints: DataFrame, first: Column, distance: int) -> DataFrame:
    """(fingerprint, first): the least ``first`` in the group of each fingerprint."""
    entries = materialize(prints.groupBy("fingerprint").agg(F.min(first).alias("own")), "entries")
    linked = connected_components(similar_fingerprints(entries, distance))
    groups = materialize(
        entries.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "own", "component"), "groups"
    )
    least = materialize(groups.where("component is not null").groupBy("component").agg(F.min("own").alias("least")), "least")
    return materialize(
        groups.join(least, "component", "left").select("fingerprint", F.coalesce("least", "own").alias("first")), "named"
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Every document with the smallest id among its near-duplicates: (doc_id, fingerprint, component_id).

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and
    belong together if a chain of links connects them. Texts without words have
    fingerprint 0 and are linked like others. Documents without an id get the group of
    their fingerprint, and a null ``component_id`` if nothing in it has an id.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    groups = _groups(prints, F.col("doc_id"), distance)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates; columns as in ``docs``.

    It is the one with the smallest id, or one of those if the id repeats. A document
    without an id is kept only if its group has none with one.
    """
    rows = numbered(docs)
    texts = rows.select("row", "doc.doc_id", "doc.text")
    prints = materialize(fingerprints(texts, shingle, ("row", "doc_id")), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = _groups(prints, first, distance).select("first.row").distinct()
    return rows.join(kept, "row", "left_semi").select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
