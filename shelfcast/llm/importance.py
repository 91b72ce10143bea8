"""Draws documents whose word runs are distributed like those of a target corpus.

The features of a text are its runs of consecutive words, hashed into buckets by CRC-32.
Each text is scanned once, keeping the checksum of everything before and after each word.
The checksum of any run then follows from two of these: CRC-32 is linear over GF(2), so
shifting the checksum before the run by the run's length and adding it to the one after
cancels all that comes earlier. Longer runs cost no second scan.

A bucket gains by how much more often the target uses it than the documents do, and a
document's weight is the sum over its features. Gumbel noise from a hash of the id turns
the highest scores into a random draw in proportion to the weights, the same on each run.
Only the counts of the buckets pass through the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shelfcast.llm.documents import beside_text, numbered, plain_words, small_batches, utf8
from shelfcast.scratch import materialize

#: Bytes of text whose words are held at a time.
BATCH = 4 << 20


def _apply(table: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """A linear map, given by its values for each byte in each place, at many checksums."""
    parts = [table[place][(checksums >> np.uint32(8 * place)) & np.uint32(255)] for place in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


@cache
def _shifts() -> list[np.ndarray]:
    """For each power of two, the map of a checksum to that of the text with so many zero bytes added."""
    zero = crc32(b"\0")
    tables = [np.array([[crc32(b"\0", b << 8 * place) ^ zero for b in range(256)] for place in range(4)], np.uint32)]
    while len(tables) < 31:
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


def shifted(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each checksum adds to that of a text which goes on for ``lengths`` more bytes."""
    for bit, table in enumerate(_shifts()):
        if not (lengths >> bit).any():
            break
        checksums = np.where(lengths >> bit & 1, _apply(table, checksums), checksums)
    return checksums


def run_checksums(texts: list[bytes], runs: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner and CRC-32 of every run of words, and the number of words of each text.

    ``runs`` has the fewest and most words of a run. A run's words are joined by one space.
    """
    words = [plain_words(x) for x in texts]
    counts = np.array([len(x) for x in words], np.int64)
    before, after, now = [], [], 0
    for text in words:
        for word in text:
            start = crc32(b" ", now)
            now = crc32(word, start)
            before.append(start)
            after.append(now)
    starts, ends = np.array(before, np.uint32), np.array(after, np.uint32)
    stops = np.cumsum(np.fromiter((len(w) + 1 for x in words for w in x), np.int64, len(before)))
    owner = np.repeat(np.arange(len(texts)), counts)
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for size in range(runs[0], runs[1] + 1):
        last = np.arange(size - 1, len(starts))
        last = last[owner[last] == owner[last - size + 1]]
        first = last - size + 1
        begin = np.where(first > 0, stops[first - 1], 0) + 1
        owners.append(owner[last])
        found.append(ends[last] ^ shifted(starts[first], stops[last] - begin))
    return np.concatenate(owners), np.concatenate(found), counts


def bucket_counts(docs: DataFrame, runs: tuple[int, int], buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in small_batches(batches, BATCH):
            total += np.bincount(run_checksums(utf8(batch), runs)[1] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def weigh(docs: DataFrame, target: DataFrame, runs: tuple[int, int] = (1, 1), buckets: int = 10_000) -> DataFrame:
    """Every document with its weight: (doc, n_words, n_features, weight).

    ``doc`` has the columns of ``docs`` except the text. ``target`` needs only a column
    ``text``. Null and empty texts have no features and weight 0.
    """
    gains = bucket_gains(bucket_counts(docs, runs, buckets), bucket_counts(target, runs, buckets))

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH):
            owner, checksums, words = run_checksums(utf8(batch), runs)
            order = np.argsort(owner, kind="stable")
            sums = np.concatenate([[0], np.cumsum(gains[checksums[order] % buckets])])
            features = np.bincount(owner, minlength=batch.num_rows)
            ends = np.cumsum(features)
            found = [words, features, sums[ends] - sums[ends - features]]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *map(pa.array, found)], schema.names)

    rows = beside_text(docs)
    schema = StructType([rows.schema["doc"]])
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, LongType())
    return rows.mapInArrow(weights, schema)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise times 1000, rounded down, from a hash of the id; a missing id counts as an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / float(1 << 32)))).cast("long")


def draw(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, **features
) -> DataFrame:
    """Every document with its score and its place in the draw: (doc, n_features, weight, score, rank).

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn,
    those with the highest scores and among equals with the smallest ids. ``rank`` counts
    from 1 and is null for the others. Rows that repeat are drawn like any others.
    """
    weighed = materialize(weigh(docs, target, **features), "weights")
    scored = weighed.withColumn("score", F.col("weight") + _noise(F.col("doc.doc_id"), seed))
    order = [(F.col("n_words") < least_words), F.col("score").desc(), F.col("doc.doc_id").asc_nulls_last()]
    # Sorted parts follow each other, so a row's rank is its place in its part and the sizes of those before.
    placed = materialize(
        scored.orderBy(*order).withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1),
        "draw",
    )
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if(F.col("n_words") >= least_words).alias("fit")).orderBy("part").collect()
    drawn = sum(x.fit for x in sizes) * percent // 100
    starts = {a.part: n for a, n in zip(sizes, np.cumsum([0] + [x.n for x in sizes]).tolist(), strict=False)}
    before = docs.sparkSession.createDataFrame(list(starts.items()), "part int, earlier long")
    rank = F.col("earlier") + F.col("place")
    return placed.join(F.broadcast(before), "part").select(
        "doc", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents that ``draw`` picks, whole; columns as in ``docs``."""
    rows = numbered(docs)
    picked = draw(rows.select("row", "doc.doc_id", "doc.text"), target, **options).where("rank is not null")
    return rows.join(picked.select("doc.row"), "row", "left_semi").select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
