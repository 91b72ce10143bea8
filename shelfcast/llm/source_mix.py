"""Mixes the sources of a corpus so that each supplies a chosen share of all words.

The words of each source are laid end to end in an order fixed by hashed document ids and
divided into blocks of equal length; a document belongs to the block that it begins in, so
that it stays whole. A source has a slot for each block and pass over it. A pseudorandom
permutation of the block numbers, another one for each source and pass, says which block
a slot gets, and slots and blocks are joined by that number. The last pass ends where the
source has supplied its share, and only the document at that place is cut.

The slots are dealt to output shards: for every shard, the number of slots per source is
drawn from a multinomial distribution over the quotas still open, so that the shards are
random mixes and the corpus as a whole meets its targets.

One row per source passes through the driver. Positions come from sums over buckets whose
number grows with the square root of the rows, so neither the documents of a large source
nor its buckets meet in a large group.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.documents import WORD, numbered, utf8
from shelfcast.scratch import materialize

BLOCK_WORDS = 4096
SHARDS = 64
#: How often a document may be used.
MAX_PASSES = 3
#: Slots that one row stands for until they are spread over the tasks.
CHUNK = 4096


def target_sizes(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """The words that each source should supply.

    Sources in order of code points, null last, weigh ``weights`` in turn, and together
    supply as many words as there are. None supplies more than ``MAX_PASSES`` times its
    own; the excess goes to the others by weight, until all fit.
    """
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(order)}
    rest, open_, targets = float(sum(sizes.values())), set(order), {}
    while open_:
        total = sum(weight[x] for x in open_)
        full = [x for x in order if x in open_ and rest * weight[x] / total > MAX_PASSES * sizes[x]]
        if not full:
            return targets | {x: rest * weight[x] / total for x in open_}
        for x in full:
            targets[x] = float(MAX_PASSES * sizes[x])
        rest -= sum(targets[x] for x in full)
        open_ -= set(full)
    return targets


def draw_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots of each source in each shard: multinomial draws that add up to ``slots``."""
    rng, open_ = np.random.default_rng(seed), np.array(slots, np.int64)
    drawn = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        wanted = int(open_.sum()) // (shards - shard)
        while wanted:  # what exceeds a source's quota is drawn again among the others
            got = np.minimum(rng.multinomial(wanted, open_ / open_.sum()), open_)
            drawn[shard] += got
            open_ -= got
            wanted -= int(got.sum())
    return drawn


def permutation(size: int, *names: object) -> tuple[int, int]:
    """Step and start of the permutation i -> (start + step * i) mod ``size``, picked by a hash of ``names``."""
    picked = int.from_bytes(hashlib.sha256(repr(names).encode()).digest(), "big")
    step = picked % size or 1
    while math.gcd(step, size) > 1:
        step += 1
    return step, (picked >> 128) % size


def _with_begin(rows: DataFrame, group: str, bucket: Column, order: list[str]) -> DataFrame:
    """``rows`` with ``begin``, the sum of ``size`` over the rows before it in its group.

    ``bucket`` must not fall along ``order``. Buckets are summed up first, so that no
    group has to be in one place.
    """
    placed = rows.withColumn("bucket", bucket)
    sums = placed.groupBy(group, "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        sums.select(
            F.col(group).alias("of"), F.col("bucket").alias("at"),
            F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"),
        ),
        "offsets",
    )
    within = Window.partitionBy(group, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = inside.join(offsets, F.col(group).eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
    return joined.select(*rows.columns, (F.col("inside") + F.col("offset")).alias("begin"))


def lay_out(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Documents with their place in their source: (row, doc_id, source, size, begin).

    ``docs`` has (row, doc_id, source, text), and ``row`` tells its rows apart even if ids
    repeat or are missing. ``size`` is the number of words, 0 for a null text, and ``begin`` the words of the
    source before the document. Another ``seed`` gives another order.
    """
    sized = materialize(
        docs.select(
            "row", "doc_id", "source", F.xxhash64("doc_id", "text", F.lit(seed)).alias("hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    bucket = F.pmod("hash", F.lit(math.isqrt(sized.count()) + 1))
    return materialize(_with_begin(sized, "source", bucket, ["hash", "size", "row"]).drop("hash"), "places")


def mix(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block_words: int = BLOCK_WORDS, shards: int = SHARDS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The sources' documents and what the mix takes of them: (places, taken).

    ``docs`` is as for ``lay_out``. ``places`` has every document as ``lay_out`` does, with
    source_size and target. ``taken`` has a row for each use of a document: shard, slot (of
    its source), row, words (taken from its beginning). The same documents give the same mix.
    """
    spark = docs.sparkSession
    places = lay_out(docs, seed)
    sizes = {r["source"]: r["size"] for r in places.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = target_sizes(sizes, weights)
    sources = []
    for number, name in enumerate(sorted(sizes, key=lambda x: (x is None, x or ""))):
        size, target = sizes[name], float(targets[name])
        blocks = -(-size // block_words)
        passes = int(target // size) if size else 0
        orders = [permutation(blocks, name, turn, seed) for turn in range(passes + 1)] if size else []
        sources.append((number, name, size, target, blocks, passes, round(target - passes * size), [x for x, _ in orders], [x for _, x in orders]))
    of = spark.createDataFrame(
        sources,
        "number int, of string, source_size long, target double, blocks long, passes int, rest long, steps array<long>, starts array<long>",
    )
    named = places.join(F.broadcast(of), F.col("source").eqNullSafe(F.col("of")))
    begun = named.where("size > 0").select("number", F.floor(F.col("begin") / block_words).alias("block"), "row", "size", "begin")
    blocks = begun.groupBy("number", "block").agg(F.sum("size").alias("size"), F.min("begin").alias("first"))

    last = (F.col("passes") + 1) * F.col("blocks") - 1
    chunks = of.where("blocks > 0").select("*", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(CHUNK).cast("long"))).alias("from"))
    slots = chunks.repartition("number", "from").select(
        "*", F.explode(F.sequence("from", F.least(F.col("from") + CHUNK - 1, last))).alias("slot")
    ).withColumn("pass", F.floor(F.col("slot") / F.col("blocks")).cast("int"))
    index = F.pmod(F.get("starts", "pass") + F.get("steps", "pass") * F.pmod("slot", "blocks"), "blocks")
    filled = materialize(
        slots.select("number", "slot", index.alias("block"), "rest", (F.col("pass") == F.col("passes")).alias("ending"))
        .join(blocks, ["number", "block"]),
        "slots",
    )
    ending = _with_begin(filled.where("ending"), "number", F.floor(F.col("slot") / (math.isqrt(filled.count()) + 1)), ["slot"])
    used = materialize(
        filled.where("not ending").withColumn("room", F.col("size"))
        .unionByName(ending.where("begin < rest").withColumn("room", F.col("rest") - F.col("begin")).drop("begin"))
        .select("number", "block", "slot", "first", "room"),
        "used-slots",
    )
    quotas = {r["number"]: r["slots"] for r in used.groupBy("number").agg((F.max("slot") + 1).alias("slots")).collect()}
    drawn = draw_counts([quotas.get(x[0], 0) for x in sources], shards, seed)
    bounds = spark.createDataFrame(
        [(x[0], np.cumsum(drawn[:, x[0]]).tolist()) for x in sources], "number int, bounds array<long>"
    )
    shard = F.size(F.filter("bounds", lambda x: x <= F.col("slot"))).alias("shard")
    dealt = used.join(F.broadcast(bounds), "number").select("number", "block", shard, "slot", "first", "room")
    words = F.least("size", F.col("room") - F.col("begin") + F.col("first"))
    taken = begun.join(dealt, ["number", "block"]).select("shard", "slot", "row", words.alias("words")).where("words > 0")
    return named.select("row", "doc_id", "source", "size", "begin", "source_size", "target"), taken


def taken_by_document(docs: DataFrame, **options) -> DataFrame:
    """Each document with the words that the mix takes of it: (doc_id, size, source_size, target, taken, shards).

    ``shards`` lists the output shards that the document is in, one for each use.
    """
    places, taken = mix(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), **options)
    sums = materialize(taken.groupBy("row").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards")), "taken")
    return places.join(sums, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix; columns as in ``docs``.

    A document comes once for each pass that takes words of it, at most ``MAX_PASSES``
    times. The document in which the last pass over its source ends is cut there.
    Documents of which nothing is taken are left out. Ids may repeat or be missing. Each
    part of the result has its documents in order of their shards.
    """
    rows = numbered(docs)
    _, taken = mix(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), **options)
    spans = re.compile(WORD.encode())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, size in zip(utf8(batch), batch.column("words").to_pylist(), strict=True):
                ends = [m.end() for m in spans.finditer(text)]
                texts.append(text if size == len(ends) else text[: ends[size - 1]])
            at = batch.schema.get_field_index("text")
            strings = pa.array(texts, pa.binary()).cast(pa.string())
            yield batch.set_column(at, "text", strings).select(["doc", "text"])

    joined = rows.join(taken, "row").sortWithinPartitions("shard", "slot", "row")
    chosen = joined.select("doc", F.col("doc.text").alias("text"), "words")
    kind = joined.schema["doc"].dataType.simpleString()
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return chosen.mapInArrow(cut, f"doc {kind}, text string").select(
        *[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
    )
