"""Per-series linear regression trained by full-batch gradient descent, and its scoring.

Each series has its own model over its 30 scaled training points. With a constant 1
appended to each feature vector (the last coordinate is the intercept), ``n`` points and
step ``s``::

    theta_0 = (0, ..., 0, 1)
    theta_t = theta_{t-1} - (s / sqrt(t)) * (1/n) * sum((theta_{t-1} . x - y) x),  t = 1..N
    stop after step t >= 2 when |theta_t - theta_{t-1}| < tol * max(|theta_t|, 1)

No regularisation and no standardisation; this is deliberately not least squares, since
the schedule stops far from the optimum. The sum over the points equals ``A theta - c`` with
``A = sum(x x')`` and ``c = sum(y x)``, which are computed once per series, so a step does not
read the points again. Training runs in ``mapInArrow``: ``SERIES_AT_ONCE`` series are stepped
together, whatever the size of the Arrow batch, and a batch serves all step sizes. The work is
vectorised across series and spread over all tasks, and a Python worker's memory does not grow
with the number of series. Scoring and the training error are Spark expressions over the packed
rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.numbers import dot

N_FEATURES = 10
SERIES_AT_ONCE = 512
DEFAULT_TOL = 0.001

# The training function runs in the executors' Python workers. Shipping this module's
# code with the task (by value) means executors only need numpy and pyarrow, not this
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def gradient_descent(
    x: np.ndarray, y: np.ndarray, steps: np.ndarray, iterations: int, tol: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit many models at once.

    ``x`` is ``(batch, n, d)``, ``y`` is ``(batch, n)`` and ``steps`` is ``(batch,)``.
    Returns ``theta`` of shape ``(batch, d + 1)`` (intercept last) and the number of
    steps each model ran. Diverging models keep their NaN or infinite values.
    """
    batch, n, d = x.shape
    design = np.concatenate([x, np.ones((batch, n, 1))], axis=2)
    across = design.transpose(0, 2, 1)
    # The series are the last axis from here on, so that each operation runs along them.
    products = np.ascontiguousarray((across @ design).transpose(1, 2, 0)) / n
    targets = np.ascontiguousarray((across @ y[:, :, None])[:, :, 0].T) / n
    theta = np.zeros((d + 1, batch))
    theta[d] = 1.0
    used = np.zeros(batch, dtype=np.int32)
    active, current = np.arange(batch), theta.copy()
    with np.errstate(all="ignore"):
        for t in range(1, iterations + 1):
            gradient = (products * current[:, None]).sum(axis=0) - targets
            updated = current - steps / np.sqrt(t) * gradient
            theta[:, active] = updated
            used[active] = t
            if t >= 2 and tol > 0:
                change = np.linalg.norm(updated - current, axis=0)
                going = ~(change < tol * np.maximum(np.linalg.norm(updated, axis=0), 1.0))
                if not going.any():
                    break
                if not going.all():
                    active, steps, updated = active[going], steps[going], updated[:, going]
                    products, targets = products[:, :, going], targets[:, going]
            current = updated
    return theta.T, used


def _lists(values: pa.Array, length: int) -> pa.ListArray:
    """``values`` cut into lists of ``length``."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, length, dtype=np.int32)), values)


def _fit_batches(
    batches: Iterator[pa.RecordBatch], steps: Sequence[float], iterations: int, tol: float
) -> Iterator[pa.RecordBatch]:
    """Append ``models``: per series a list with one model for each step size."""
    for batch in batches:
        for start in range(0, batch.num_rows, SERIES_AT_ONCE):
            part = batch.slice(start, SERIES_AT_ONCE)
            rows = part.num_rows
            y = part.column("y_train").flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
            x = part.column("x_train").flatten().to_numpy(zero_copy_only=False).reshape(*y.shape, -1)
            fits = [gradient_descent(x, y, np.full(rows, step), iterations, tol) for step in steps]
            theta = np.stack([fit[0] for fit in fits], axis=1).reshape(rows * len(steps), -1)
            used = np.stack([fit[1] for fit in fits], axis=1).reshape(-1)
            models = pa.StructArray.from_arrays(
                [
                    pa.array(np.tile(np.array(steps, dtype=np.float64), rows)),
                    _lists(pa.array(theta[:, :-1].reshape(-1)), theta.shape[1] - 1),
                    pa.array(theta[:, -1]),
                    pa.array(used),
                ],
                ["step_size", "weights", "intercept", "iterations_used"],
            )
            yield pa.RecordBatch.from_arrays(
                [*part.columns, _lists(models, len(steps))], [*part.schema.names, "models"]
            )


def fit_models(
    packed: DataFrame, steps: Sequence[float], iterations: int, tol: float = DEFAULT_TOL
) -> DataFrame:
    """Train one model per packed row and step size.

    ``packed`` comes from ``features.pack_examples``. Adds ``step_size``, ``weights``
    (array of 10), ``intercept`` and ``iterations_used``.
    """
    steps = [float(s) for s in steps]
    iterations = int(iterations)
    tol = float(tol)
    model = T.StructType(
        [
            T.StructField("step_size", T.DoubleType()),
            T.StructField("weights", T.ArrayType(T.DoubleType())),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("iterations_used", T.IntegerType()),
        ]
    )
    schema = T.StructType(packed.schema.fields + [T.StructField("models", T.ArrayType(model))])
    fitted = packed.mapInArrow(lambda it: _fit_batches(it, steps, iterations, tol), schema)
    return fitted.select(*packed.columns, F.inline("models"))


def score(models: DataFrame) -> DataFrame:
    """Add ``prediction = weights . x_pred + intercept`` and the in-sample ``mse`` (divided by n)."""
    def row_error(i):
        row = F.slice(F.col("x_train"), i * N_FEATURES + 1, N_FEATURES)
        return dot(F.col("weights"), row) + F.col("intercept") - F.get(F.col("y_train"), i)

    n = F.size(F.col("y_train"))
    squared = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.pow(row_error(i), 2))
    return models.select(
        "*",
        (dot(F.col("weights"), F.col("x_pred")) + F.col("intercept")).alias("prediction"),
        (F.aggregate(squared, F.lit(0.0), lambda a, b: a + b) / n).alias("mse"),
    )
