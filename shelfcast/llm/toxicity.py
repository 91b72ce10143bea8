"""Grades the toxicity of documents by cumulative-link ordinal regression.

The features of a document are the words it contains, hashed, as far as labelled
documents show that they matter. One weight vector places
the document on a scale, and ordered thresholds cut the scale into grades: the
probability of a grade above k is the logistic function of the score less threshold k.
The result is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import utf8
from shelfcast.llm.sampling import sample_ids

FEATURES = 1 << 20
EDGES = b".,;:!?\"'()[]{}*_-%&$#"


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability that each document's grade is above 0, 1 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def word_numbers(text: bytes) -> list[int]:
    """The hashed numbers of the different words of a text, without case and outer punctuation."""
    return [crc32(x) % FEATURES for x in {w.strip(EDGES) for w in set(text.lower().split())} if x]


def telling_words(words: list[np.ndarray], toxic: np.ndarray, least: int = 5, deviation: float = 4.0) -> np.ndarray:
    """Marks the words that tell toxic documents from others, in both directions: 1, -1, or 0 for the rest.

    Such a word is in ``least`` documents or more, and in more or fewer toxic ones than
    chance would have it, by ``deviation`` standard deviations.
    """
    flat = np.concatenate([np.zeros(0, np.int64), *words])
    owner = np.repeat(np.arange(len(words)), [len(x) for x in words])
    every, bad = (np.bincount(x, minlength=FEATURES) for x in (flat, flat[toxic[owner]]))
    share = every / max(1, len(words))
    expected = toxic.sum() * share
    off = (bad - expected) / np.sqrt(np.maximum(expected * (1 - share) * (1 - toxic.mean()), 1e-9))
    return np.where((every >= least) & (np.abs(off) >= deviation), np.sign(off), 0).astype(int)


def severity_grades(words: list[np.ndarray], toxic: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 of labelled documents: 0 if not toxic, else 1 to 3 by how many words speak for it."""
    found = np.array([np.count_nonzero(telling[x] > 0) for x in words])
    return np.where(toxic, np.clip(found, 1, 3), 0).astype(int)


def fit_ordinal(
    words: list[np.ndarray], grades: np.ndarray, counts: np.ndarray | None = None, rounds: int = 200, ridge: float = 0.3
) -> OrdinalModel:
    """Penalised maximum likelihood of the cumulative-link model over documents given as word numbers.

    ``counts`` says how many documents each one stands for, on average one.
    """
    counts = np.ones(len(words)) if counts is None else counts
    top = int(grades.max(initial=0)) or 1
    used, flat = np.unique(np.concatenate([np.zeros(0, np.int64), *words]), return_inverse=True)
    owner = np.repeat(np.arange(len(words)), [len(x) for x in words])
    weights, levels = np.zeros(len(used)), np.arange(top)
    shares = np.array([np.average(grades > k, weights=counts) for k in levels]).clip(1e-4, 1 - 1e-4)
    thresholds = np.log((1 - shares) / shares)
    values = [weights, thresholds]
    means, squares = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values]
    rows = np.arange(len(grades))
    for turn in range(1, rounds + 1):
        model = OrdinalModel(values[0], np.maximum.accumulate(values[1]))
        over = model.above(np.bincount(owner, values[0][flat], len(grades)))
        ends = np.concatenate([np.ones((len(rows), 1)), over, np.zeros((len(rows), 1))], 1)
        high, low = ends[rows, grades], ends[rows, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        # The grade's probability is high - low; both are logistic functions of the score.
        up, down = counts * high * (1 - high) / chance, counts * low * (1 - low) / chance
        pull = up - down
        slope = np.bincount(flat, -pull[owner], len(used)) + ridge * values[0]
        turn_slope = np.array([up[grades == k + 1].sum() - down[grades == k].sum() for k in levels])
        for i, gradient in enumerate((slope, turn_slope)):
            means[i] = 0.9 * means[i] + 0.1 * gradient
            squares[i] = 0.99 * squares[i] + 0.01 * gradient**2
            values[i] = values[i] - 0.05 * means[i] / (1 - 0.9**turn) / (np.sqrt(squares[i] / (1 - 0.99**turn)) + 1e-6)
    full = np.zeros(FEATURES, np.float32)
    full[used] = values[0]
    return OrdinalModel(full, np.maximum.accumulate(values[1]))


def grade_toxicity(docs: DataFrame, labels: DataFrame, most: int = 8192) -> DataFrame:
    """Every document's expected severity: (doc_id, severity, grade, toxic).

    ``labels`` has (doc_id, toxic 0 or 1); the model learns from at most ``most`` toxic
    and as many other documents, which count in the fit for as many as there are. ``severity`` is the expected grade, 0 to 3, ``grade``
    the median one, and ``toxic`` whether a grade above 0 is likelier than not. A
    null text counts as empty. Without labels everything has severity 0.
    """
    labelled = labels.where("toxic in (0, 1)")
    ids = sample_ids(labelled, most, "toxic")

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(word_numbers(x), "<i4").tobytes() for x in utf8(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "words"])

    sample = (
        docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
        .select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(numbers, "toxic int, words binary").collect()
    )
    words = [np.frombuffer(x.words, "<i4").astype(np.int64) for x in sample]
    toxic = np.array([x.toxic == 1 for x in sample], bool)
    model = None
    if toxic.any():
        telling = telling_words(words, toxic)
        all_toxic, every = labelled.agg(F.sum("toxic"), F.count("*")).first()
        share = all_toxic / every
        counts = np.where(toxic, share / toxic.mean(), (1 - share) / max(1 - toxic.mean(), 1e-9))
        model = fit_ordinal([x[telling[x] != 0] for x in words], severity_grades(words, toxic, telling), counts)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            over = np.zeros((batch.num_rows, 1))
            if model:
                scores = [float(model.weights[word_numbers(x)].sum()) if x else 0.0 for x in utf8(batch)]
                over = model.above(np.array(scores))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(over.sum(1)), pa.array((over >= 0.5).sum(1).astype(np.int32)),
                 pa.array(over[:, 0] >= 0.5)],
                ["doc_id", "severity", "grade", "toxic"],
            )

    return docs.select("doc_id", "text").mapInArrow(grade, "doc_id long, severity double, grade int, toxic boolean")
