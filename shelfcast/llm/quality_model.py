"""Scores the quality of documents by kernel ridge regression over statistics of the text.

Random Fourier features turn the Gaussian kernel into a plain inner product, so the fit
is a set of normal equations that partitions add up. Isotonic regression on documents
that the fit has not seen turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import id_split, utf8
from shelfcast.llm.sampling import sample_ids
from shelfcast.scratch import materialize

WAVES, WIDTH, RIDGE = 256, 3.0, 1.0
#: Tasks that add up the normal equations.
PARTS = 16
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".", b",", b"!?",
    b"|<>", b"#*$%&@", b"\"'()[]{}:;-_/\\=+~^`", bytes(range(128, 256)),
]
_CLASS_OF = np.full(256, len(BYTE_CLASSES))
for _i, _set in enumerate(BYTE_CLASSES):
    _CLASS_OF[list(_set)] = _i
STATISTICS = len(BYTE_CLASSES) + 6


def statistics(text: bytes) -> list[float]:
    """Shares of byte classes, length, and how much of the text repeats."""
    counts = np.bincount(_CLASS_OF, np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(BYTE_CLASSES) + 1)
    words, lines = text.split(), text.split(b"\n")
    size, n = max(1, len(text)), max(1, len(words))
    pairs = len(set(zip(words, words[1:], words[2:], strict=False)))
    return [
        *np.sqrt(counts[: len(BYTE_CLASSES)] / size).tolist(),
        np.log1p(len(words)), size / n if words else 0.0, len(set(words)) / n, pairs / max(1, len(words) - 2),
        len(set(lines)) / len(lines), np.log1p(len(words) / len(lines)),
    ]


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    inputs: np.ndarray
    outputs: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        """Random Fourier features, with a constant."""
        scaled = np.clip((values - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / WAVES) * np.cos(scaled @ self.waves + self.shifts)
        return np.concatenate([waves, np.ones((len(values), 1))], 1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality."""
        return np.interp(self.features(values) @ self.weights, self.inputs, self.outputs)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least-squares rising fit of ``y`` over ``x``: means of x and of y in each level stretch."""
    blocks: list[list[float]] = []
    for i in np.argsort(x, kind="stable"):
        blocks.append([1.0, x[i], y[i]])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][0] >= blocks[-1][2] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    fit = np.array(blocks)
    return fit[:, 1] / fit[:, 0], fit[:, 2] / fit[:, 0]


def _measured(docs: DataFrame, columns: str) -> DataFrame:
    """``docs`` with ``text`` replaced by its statistics; ``columns`` is the schema of the others."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([statistics(x) for x in utf8(batch)], pa.list_(pa.float64()))
            yield batch.set_column(batch.schema.get_field_index("text"), "values", values)

    return docs.mapInArrow(measure, f"{columns}, values array<double>")


def fit_quality(rows: DataFrame, seed: int = 0) -> QualityModel | None:
    """The model for rows of (good 0 or 1, fold 0 or 1, values); None if there are none.

    Fold 0 gives the normal equations, summed by at most ``PARTS`` tasks, and fold 1 the
    calibration.
    """
    moments = rows.select(F.posexplode("values")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).collect()
    if not moments:
        return None
    rng = np.random.default_rng(seed)
    by_place = np.array([x[1:] for x in sorted(moments)], float)
    nothing = np.zeros(0)
    model = QualityModel(
        by_place[:, 0], np.maximum(by_place[:, 1], 1e-3), rng.normal(size=(len(by_place), WAVES)) / WIDTH,
        rng.uniform(0, 2 * np.pi, WAVES), nothing, nothing, nothing,
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WAVES + 1, WAVES + 2))
        for batch in batches:
            if batch.num_rows:
                wave = model.features(np.array(batch.column("values").to_pylist()))
                total += wave.T @ np.column_stack([wave, batch.column("good").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = rows.where("fold = 0").select("good", "values").repartition(PARTS).mapInArrow(add_up, "total binary").collect()
    total = sum(np.frombuffer(x.total).reshape(WAVES + 1, -1) for x in parts)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(WAVES + 1), total[:, -1])
    seen = rows.where("fold = 1").select("good", "values").collect()
    if not seen:
        seen = rows.select("good", "values").collect()
    raw = model.features(np.array([x.values for x in seen])) @ model.weights
    model.inputs, model.outputs = isotonic(raw, np.array([x.good for x in seen], float))
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, parts: int = 4, held_out: int = 2, most: int = 16384, threshold: float = 0.7
) -> DataFrame:
    """The quality of every document: (doc_id, held_out, score, predicted).

    ``labels`` has (doc_id, quality 0 or 1). The model learns from at most ``most``
    labelled documents, none of them in part ``held_out`` of the ids' hash split into
    ``parts``. ``score`` is the probability of label 1 and ``predicted`` is 1 from
    ``threshold`` on. A null text counts as empty. Without labels all scores are 0.5.
    """
    out = id_split(F.col("doc_id"), parts) == held_out
    ids = sample_ids(labels.where("quality in (0, 1)").where(~out), most)
    sample = labels.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("quality").cast("int").alias("good"))
    fold = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(2)).cast("int").alias("fold")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("good", fold, "text")
    model = fit_quality(materialize(_measured(rows, "good int, fold int"), "quality-sample"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([statistics(x) for x in utf8(batch)]).reshape(-1, STATISTICS)
            scores = model.score(values) if model else np.full(len(values), 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    schema = "doc_id long, held_out boolean, score double, predicted int"
    return docs.select("doc_id", out.alias("held_out"), "text").mapInArrow(score, schema)
