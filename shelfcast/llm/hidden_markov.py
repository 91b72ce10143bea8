"""Scores texts with a hidden Markov language model trained on the corpus.

Hidden states emit word classes: each frequent word is a class of its own, the other
words share classes by their endings. Within a class a word has its share of the class's
count, so the likelihood of a text is that of its class sequence times the shares of its
rarer words. The first comes from a scaled forward recursion over the whole text, the
second from a join of the rarer words with the table of all word counts.

Training is Baum-Welch. Partitions compute expected counts with the current model, Spark
sums them by class, and the driver turns the sums, one row per class, into the next
model. The table of word counts grows with the corpus and never leaves Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm import chains
from shelfcast.llm.documents import id_split, small_batches, utf8
from shelfcast.scratch import materialize

STATES, ROUNDS = 8, 6
#: Words that are a class of their own, classes of the others, and words whose counts every task knows.
FREQUENT, ENDINGS, KNOWN = 4096, 512, 65_536
END = FREQUENT + ENDINGS
CLASSES = END + 1
#: Tokens in a training chain.
WINDOW = 256


def _key(word: bytes) -> int:
    """A word's 64-bit hash, signed."""
    value = xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def ending_class(word: bytes) -> int:
    """The class of a word that isn't frequent."""
    return FREQUENT + crc32(word[-3:]) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, n) of all different lower-cased words: hash, class by ending, count."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([_key(x) for x in counts], pa.int64()), pa.array([ending_class(x) for x in counts], pa.int32()),
             pa.array(counts.values(), pa.int64())], ["word", "ending", "n"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in small_batches(batches, 8 << 20):
            for text in utf8(batch):
                counts.update(text.lower().split())
            if len(counts) > 500_000:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    parts = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return parts.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What every task knows of the word counts; of bounded size."""

    places: dict[int, int]  # of the most frequent words, by hash, most frequent first
    counts: np.ndarray  # of those
    tokens: int
    words: int
    class_log: np.ndarray  # by class, log10 of what the counts of its words are shares of


def _vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    known = counts.orderBy(F.desc("n"), "word").limit(KNOWN).collect()
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    mass = np.zeros(CLASSES)
    for x in sums:
        mass[x.ending] = x.n + x.words + 1
    for x in known[:FREQUENT]:
        mass[x.ending] -= x.n + 1
    mass[:FREQUENT], mass[END] = 1, 1
    return Vocabulary(
        {x.word: i for i, x in enumerate(known)}, np.array([x.n for x in known], np.int64),
        sum(x.n for x in sums) + texts, sum(x.words for x in sums) + (texts > 0), np.log10(np.maximum(mass, 1)),
    )


def _encode(docs: DataFrame, vocabulary: Vocabulary, texts: int) -> DataFrame:
    """Documents as class sequences.

    Returns (doc_id, held_out, row, classes, n_tokens, n_known, base, shares, rare,
    times): ``classes`` as 16-bit numbers; ``base`` and ``shares`` the sums of the logs
    of word counts, over all tokens and over those whose class has other words; ``rare``
    and ``times`` the words whose counts only the full table has.
    """
    unit = max(1, len(vocabulary.counts))
    log = np.log10(np.append(vocabulary.counts, 0)[:unit] + 1.0)
    end_log = float(np.log10(texts + 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[bytes, int] = {}  # place if known, else -1 - class
        keys: dict[bytes, int] = {}
        for batch in small_batches(batches, 8 << 20):
            out: list[list] = [[] for _ in range(7)]
            if len(codes) > 500_000:
                codes.clear()
                keys.clear()
            for text in utf8(batch):
                words = text.lower().split()
                for word in set(words).difference(codes):
                    key = _key(word)
                    place = vocabulary.places.get(key)
                    if place is None:
                        codes[word], keys[word] = -1 - ending_class(word), key
                    else:  # the class of a word that is known but not frequent is packed above its place
                        codes[word] = place if place < FREQUENT else place + (ending_class(word) << 20)
                found = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
                known = found >= 0
                place = found[known] & ((1 << 20) - 1)
                above = found >> 20
                classes = np.where(known, np.where(above > 0, above, found), -1 - found)
                weights = log[place] if len(place) else np.zeros(0)
                rare = Counter(map(words.__getitem__, np.flatnonzero(~known).tolist()))
                values = (
                    np.append(classes, END).astype("<u2").tobytes(), len(words) + 1, int(known.sum()) + (texts > 0),
                    float(weights.sum()) + end_log,
                    float(weights[place >= FREQUENT].sum()) - float(vocabulary.class_log[classes].sum()),
                    [keys[w] for w in rare], list(rare.values()),
                )
                for column, value in zip(out, values, strict=True):
                    column.append(value)
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), *map(pa.array, out, kinds)],
                ["doc_id", "held_out", "classes", "n_tokens", "n_known", "base", "shares", "rare", "times"],
            )

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        encode,
        "doc_id long, held_out boolean, classes binary, n_tokens long, n_known long, base double, shares double, "
        "rare array<long>, times array<int>",
    ).withColumn("row", F.monotonically_increasing_id())


@dataclass
class HiddenMarkov:
    first: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray  # by class and state

    @staticmethod
    def from_counts(first: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> HiddenMarkov:
        """Relative frequencies of expected counts, with a little of everything added."""
        first, moves, emissions = first + 0.1, moves + 0.1, emissions + 0.01
        return HiddenMarkov(
            (first / first.sum()), moves / moves.sum(1, keepdims=True), emissions / emissions.sum(0)
        )


def _expected(encoded: DataFrame, model: HiddenMarkov) -> HiddenMarkov:
    """One Baum-Welch step over the training documents, in chains of ``WINDOW`` tokens."""
    first, moves, emissions = (x.astype(np.float32) for x in (model.first, model.moves, model.emissions))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts_, moves_, sums = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
        for batch in small_batches(batches, 2 << 20):
            texts = [len(x) // 2 for x in batch.column("classes").to_pylist()]
            seen = np.frombuffer(b"".join(batch.column("classes").to_pylist()), "<u2").astype(np.int64)
            if not len(seen):
                continue
            lengths = np.array([min(WINDOW, n - at) for n in texts for at in range(0, n, WINDOW)], np.int64)
            layout = chains.Layout.of(lengths)
            seen = seen[layout.order]
            emitted = emissions[seen]
            states, _ = chains.forward(first, moves, emitted, layout)
            joint, moved = chains.posterior(states, moves, emitted, layout)
            moves_ += moved
            starts_ += joint[: len(lengths)].sum(0)
            for k, weights in enumerate(np.ascontiguousarray(joint.T)):
                sums[:, k] += np.bincount(seen, weights, CLASSES)
        used = np.flatnonzero(sums.any(1))
        numbers = np.concatenate([used, CLASSES + np.arange(STATES + 1)])
        values = np.concatenate([sums[used], moves_, starts_[None]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), *(pa.array(values[:, k]) for k in range(STATES))], ["number", *(f"s{k}" for k in range(STATES))]
        )

    columns = [f"s{k}" for k in range(STATES)]
    parts = encoded.where(~F.col("held_out")).select("classes").mapInArrow(
        count, "number long, " + ", ".join(f"{x} double" for x in columns)
    )
    table = np.zeros((CLASSES + STATES + 1, STATES))
    for row in parts.groupBy("number").agg(*[F.sum(x).alias(x) for x in columns]).collect():
        table[row[0]] = row[1:]
    return HiddenMarkov.from_counts(table[-1], table[CLASSES:-1], table[:CLASSES])


def train(encoded: DataFrame, rounds: int = ROUNDS, seed: int = 0) -> HiddenMarkov:
    """Baum-Welch from states that differ by chance and tend to last."""
    rng = np.random.default_rng(seed)
    model = HiddenMarkov.from_counts(
        np.ones(STATES), np.ones((STATES, STATES)) + 9 * STATES * np.eye(STATES), rng.gamma(2.0, size=(CLASSES, STATES))
    )
    for _ in range(rounds):
        model = _expected(encoded, model)
    return model


def _likelihoods(encoded: DataFrame, model: HiddenMarkov) -> DataFrame:
    """``encoded`` with ``sequence``, the log10 probability of the class sequence, for ``classes``."""
    keep = ["doc_id", "held_out", "row", "n_tokens", "n_known", "base", "shares"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4 << 20):
            data = batch.column("classes").to_pylist()
            lengths = np.array([len(x) // 2 for x in data], np.int64)
            seen = np.frombuffer(b"".join(data), "<u2")
            total = chains.log_weights(model.first, model.moves, model.emissions, seen, lengths)
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in keep), pa.array(total)], [*keep, "sequence"])

    return encoded.select(*keep, "classes").mapInArrow(
        score,
        "doc_id long, held_out boolean, row long, n_tokens long, n_known long, base double, shares double, sequence double",
    )


def score_texts(docs: DataFrame, parts: int = 7, held_out: int = 2) -> DataFrame:
    """Log10 likelihood of every text: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    The model learns from the documents that aren't in part ``held_out`` of the ids'
    hash split into ``parts``. Tokens are lower-cased words and one end per text; a null
    text is empty and has the end alone. ``n_known`` counts the tokens that occur in
    training, ``base_score`` is the likelihood by word counts with one added to each.
    """
    split = docs.select("doc_id", "text", (F.coalesce(id_split(F.col("doc_id"), parts), F.lit(-1)) == held_out).alias("held_out"))
    learned = split.where(~F.col("held_out"))
    counts = materialize(count_words(learned), "word-counts")
    texts = learned.count()
    vocabulary = _vocabulary(counts, texts)
    encoded = materialize(_encode(split, vocabulary, texts), "encoded")
    scored = _likelihoods(encoded, train(encoded))
    rare = encoded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select(
        "row", F.col("x.rare").alias("word"), F.col("x.times").alias("times")
    )
    found = rare.join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log"), F.sum("times").alias("rare_known")
    )
    extra = F.coalesce("rare_log", F.lit(0.0))
    total = F.log10(F.lit(float(vocabulary.tokens + vocabulary.words + 1)))
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + extra - F.col("n_tokens") * total).alias("base_score"),
        (F.col("sequence") + F.col("shares") + extra).alias("score"),
    )
