"""Ranks documents for text queries by BM25 in whole numbers, with a Block-Max MaxScore search.

Each task indexes its documents in segments. A term's postings lie in blocks, one for each
256 documents in which it occurs, at two bytes a posting, and every block says how often at
most the term occurs in a document and how short its shortest document is. From these and
the corpus statistics follows the most that a document of the block can gain by the term.

A search adds up whole lists, those that can give the most first, until the remaining ones
together can't lift another document into the best. These remaining lists only refine the
candidates, and only where the maxima of the blocks leave a candidate a chance; all other
blocks stay packed. Small segments are searched together as one shard. Each shard gives
its best documents for every query, and the best of these are the result.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.documents import numbered, plain_words, small_batches, utf8
from shelfcast.scratch import materialize

#: Documents of a block, as a power of two, so that a place in it takes one byte.
BLOCK_BITS = 8
#: Terms, with repeats, and documents of a segment at most, but for its last document.
SEGMENT_TERMS, SEGMENT_DOCUMENTS = 1 << 23, 1 << 16
#: Queries that search the index together.
QUERIES = 4096
#: A count of this or more lies apart.
MANY = 255
#: Stands for a missing document id, so that it comes last.
NO_ID = (1 << 63) - 1

INDEX = (
    "segment long, terms long, term string, n long, block array<int>, size array<int>, most array<long>, "
    "least array<long>, place binary, count binary, many array<long>, ids array<long>, lengths array<long>"
)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values))


def _bytes(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(np.uint8))])


class Segment:
    """Postings of documents that are indexed together."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.kinds: list[int] = []
        self.terms: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, words: list[bytes]) -> None:
        found = Counter(words)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.lengths.append(len(words))
        self.kinds.append(len(found))
        self.terms.append(np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found)))
        self.counts.append(np.fromiter(found.values(), np.int64, len(found)))
        self.size += len(words)

    def full(self) -> bool:
        return self.size >= SEGMENT_TERMS or len(self.ids) >= SEGMENT_DOCUMENTS

    def rows(self, segment: int) -> Iterator[pa.RecordBatch]:
        """One row for the documents, without a term, and one for each term."""
        schema = pa.schema([
            ("segment", pa.int64()), ("terms", pa.int64()), ("term", pa.string()), ("n", pa.int64()),
            ("block", pa.list_(pa.int32())), ("size", pa.list_(pa.int32())), ("most", pa.list_(pa.int64())),
            ("least", pa.list_(pa.int64())), ("place", pa.binary()), ("count", pa.binary()),
            ("many", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
        ])
        head = {"segment": segment, "terms": self.size, "n": sum(x > 0 for x in self.lengths), "ids": self.ids, "lengths": self.lengths}
        yield pa.RecordBatch.from_pylist([head], schema)
        if not self.size:
            return
        term, count = np.concatenate(self.terms), np.concatenate(self.counts)
        doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.kinds)
        order = np.argsort(term, kind="stable")
        term, count, doc = term[order], count[order], doc[order]
        block = doc >> BLOCK_BITS
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(term) != 0) | (np.diff(block) != 0)]))
        ends = np.cumsum(np.bincount(term))
        block_ends = np.searchsorted(starts, ends)
        many = np.flatnonzero(count >= MANY)
        total = len(ends)
        columns = [
            pa.array(np.full(total, segment)), pa.array(np.full(total, self.size)),
            pa.array(list(self.numbers), pa.binary()).cast(pa.string()), pa.array(np.diff(ends, prepend=0)),
            _lists(block[starts], block_ends), _lists(np.diff(starts, append=len(term)).astype(np.int32), block_ends),
            _lists(np.maximum.reduceat(count, starts), block_ends),
            _lists(np.minimum.reduceat(np.array(self.lengths, np.int64)[doc], starts), block_ends),
            _bytes(doc & (1 << BLOCK_BITS) - 1, ends), _bytes(np.minimum(count, MANY), ends),
            _lists(count[many], np.searchsorted(many, ends)), pa.nulls(total, schema.field("ids").type),
            pa.nulls(total, schema.field("lengths").type),
        ]
        yield from small_batches(iter([pa.RecordBatch.from_arrays(columns, schema=schema)]), 8 << 20)


def build_index(docs: DataFrame) -> DataFrame:
    """The inverted index of all texts, written to the checkpoint folder; null texts have no terms."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, segment = TaskContext.get().partitionId() << 32, Segment()
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch), strict=True):
                segment.add(doc_id, plain_words(text))
                if segment.full():
                    yield from segment.rows(number)
                    number, segment = number + 1, Segment()
        if segment.ids:
            yield from segment.rows(number)

    return materialize(docs.select("doc_id", "text").mapInArrow(index, INDEX), "text-index")


class Shard:
    """Segments that are searched together, with the statistics of the whole corpus.

    ``docs`` and ``terms`` count the documents with terms and all their terms.
    """

    def __init__(self, rows: pa.Table, docs: int, terms: int) -> None:
        self.docs, self.terms = docs, terms
        heads = rows.filter(rows.column("term").is_null()).select(["segment", "ids", "lengths"]).sort_by("segment").to_pylist()
        sizes = [-(-len(x["ids"]) >> BLOCK_BITS) for x in heads]
        self.blocks = sum(sizes)
        firsts = np.cumsum([0, *sizes[:-1]])
        self.ids = np.zeros(self.blocks << BLOCK_BITS, np.int64)
        lengths = np.zeros_like(self.ids)
        for first, head in zip((firsts << BLOCK_BITS).tolist(), heads, strict=True):
            self.ids[first : first + len(head["ids"])] = head["ids"]
            lengths[first : first + len(head["ids"])] = head["lengths"]
        self.norms = self.norm(lengths)
        lists = rows.filter(rows.column("term").is_valid()).sort_by([("term", "ascending"), ("segment", "ascending")]).combine_chunks()
        parts = {name: lists.column(name).combine_chunks() for name in lists.column_names}
        per_row = parts["block"].value_lengths().to_numpy()
        segments = np.array([x["segment"] for x in heads], np.int64)
        moved = firsts[np.searchsorted(segments, parts["segment"].to_numpy())]
        self.block = parts["block"].flatten().to_numpy() + np.repeat(moved, per_row)
        self.size = parts["size"].flatten().to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.bound = self.gain(parts["most"].flatten().to_numpy(), self.norm(parts["least"].flatten().to_numpy()))
        self.place, self.count = (np.frombuffer(b"".join(parts[x].to_pylist()), np.uint8) for x in ("place", "count"))
        self.many, self.large = np.flatnonzero(self.count == MANY), parts["many"].flatten().to_numpy()
        stops = np.cumsum(per_row)
        self.lists: dict[str, slice] = {}
        for term, start, stop in zip(parts["term"].to_pylist(), (stops - per_row).tolist(), stops.tolist(), strict=True):
            earlier = self.lists.get(term)
            self.lists[term] = slice(earlier.start if earlier else start, stop)

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        """Document lengths against the average, in percent and at three quarters of their weight."""
        return 25 + 75 * lengths * self.docs // max(self.terms, 1)

    @staticmethod
    def gain(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * counts // (1000 * counts + 8 * norms)

    def unpacked(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and gains of all postings in some blocks."""
        sizes = self.size[blocks]
        at = np.arange(sizes.sum()) + np.repeat(self.start[blocks] - np.cumsum(sizes) + sizes, sizes)
        docs = (np.repeat(self.block[blocks], sizes) << BLOCK_BITS) + self.place[at]
        counts = self.count[at].astype(np.int64)
        far = counts == MANY
        if far.any():
            counts[far] = self.large[np.searchsorted(self.many, at[far])]
        return docs, self.gain(counts, self.norms[docs])

    def best(self, weights: dict[str, int], most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``most`` best documents with a score above 0, and of some that follow."""
        found = [(self.lists[x], w) for x, w in weights.items() if w and x in self.lists]
        found = sorted(((w * int(self.bound[x].max()), x, w) for x, w in found), key=lambda x: -x[0])
        rest = np.cumsum([0] + [x[0] for x in reversed(found)])[::-1]  # what the lists from each one on can give
        scores = np.zeros(len(self.ids), np.int64)
        limit, essential = 1, 0
        while essential < len(found) and rest[essential] >= limit:
            _, blocks, weight = found[essential]
            docs, gains = self.unpacked(np.arange(blocks.start, blocks.stop))
            scores[docs] += weight * gains
            essential += 1
            if len(scores) > most and scores.max() > rest[essential]:
                limit = max(1, int(np.partition(scores, -most)[-most]))
        others = found[essential:]
        ahead = np.zeros((len(others) + 1, self.blocks), np.int64)
        for i, (_, blocks, weight) in reversed(list(enumerate(others))):
            ahead[i] = ahead[i + 1]
            ahead[i, self.block[blocks]] += weight * self.bound[blocks]
        left = np.flatnonzero(scores)
        for i, (_, blocks, weight) in enumerate(others):
            left = left[scores[left] + ahead[i, left >> BLOCK_BITS] >= limit]
            wanted = np.zeros(self.blocks, bool)
            wanted[left >> BLOCK_BITS] = True
            docs, gains = self.unpacked(blocks.start + np.flatnonzero(wanted[self.block[blocks]]))
            scores[docs] += weight * gains
            if len(left) > most:
                limit = max(limit, int(np.partition(scores[left], -most)[-most]))
        left = left[scores[left] >= limit]
        order = np.lexsort((self.ids[left], -scores[left]))[:most]
        return self.ids[left[order]], scores[left[order]]


def _shard_search(weights: dict[int, dict[str, int]], docs: int, terms: int, most: int) -> Callable[[pa.Table], pa.Table]:
    """A function that answers all queries, given as terms with their weights, from the rows of a shard."""

    def search(rows: pa.Table) -> pa.Table:
        shard, none = Shard(rows, docs, terms), np.zeros(0, np.int64)
        found = [(row, *shard.best(query, most)) for row, query in weights.items()]
        return pa.table({
            "row": np.repeat(np.array(list(weights), np.int64), [len(ids) for _, ids, _ in found]),
            "doc_id": np.concatenate([none, *(ids for _, ids, _ in found)]),
            "score": np.concatenate([none, *(scores for *_, scores in found)]),
        })

    return search


def search_index(index: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents of each item: (item_id, rank, doc_id, score).

    ``items`` has (item_id, text); each row is a query of its own, and a null text finds
    nothing. A document's score adds up, over the item's terms with repeats, the term's
    rarity times a gain that grows with the term's count and falls with the document's
    length. Documents with equal scores rank by id, a missing id last; repeated rows
    count and rank like any others. Queries go through the index in blocks.
    """
    spark = index.sparkSession
    totals = index.where("term is null").agg(F.sum("n").alias("docs"), F.sum("terms").alias("terms")).first()
    docs, terms = totals.docs or 0, totals.terms or 0
    small = F.col("terms") < SEGMENT_TERMS // 2
    shards = index.where("term is null").where(small).agg(F.sum("terms")).first()[0] or 0
    shard = F.when(small, -1 - F.pmod(F.xxhash64("segment"), F.lit(shards // SEGMENT_TERMS + 1))).otherwise(F.col("segment"))
    rows = numbered(items.select("item_id", "text"))
    blocks = -(-rows.count() // QUERIES)
    result = None
    for block in range(max(1, blocks)):
        part = rows.where(F.pmod(F.xxhash64("row"), F.lit(max(1, blocks))) == block).select("row", "doc.text").collect()
        queries = {x.row: Counter(w.decode() for w in plain_words((x.text or "").encode())) for x in part}
        wanted = spark.createDataFrame([(x,) for x in sorted(set().union(*queries.values()))], "term string")
        lists = materialize(index.join(wanted, "term", "left_semi").select(*index.columns), "lists")
        spread = {x.term: x.n for x in lists.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        rarity = {x: math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for x, n in spread.items()}
        weights = {row: {x: n * rarity[x] for x, n in query.items() if x in rarity} for row, query in queries.items()}

        heads = index.where("term is null")
        found = lists.union(heads).withColumn("shard", shard).groupBy("shard").applyInArrow(
            _shard_search(weights, docs, terms, most), "row long, doc_id long, score long"
        )
        result = found if result is None else result.union(found)
    ranked = result.withColumn("rank", F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "doc_id")))
    named = ranked.where(F.col("rank") <= most).join(rows.select("row", "doc.item_id"), "row")
    return named.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """``search_index`` over a new index of ``docs``, which has (doc_id, text)."""
    return search_index(build_index(docs), items, most)
