"""Weighted multinomial logistic regression over sparse features.

MLlib's own fit scales every feature to unit variance.  With a penalty on the unscaled coefficients and many rare
terms that makes a badly conditioned problem, which takes many hundred passes, each with a gradient as long as the
vocabulary from every task.  Here L-BFGS works on the features as they are and scales its steps by how sharply the
objective bends along each coefficient, penalty included.  Each pass is one job, whose gradients are added up on the
executors; the driver holds a few vectors of coefficients.  The result is an MLlib model.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sums import sum_over_tasks

_BLOCK = "starts binary, positions binary, features binary, labels binary, weights binary"
_TYPES = (np.int64, np.int32, np.float64, np.int32, np.float64)
SPREAD = 0.05  # p * (1 - p) of a class in a fitted model, where most rows are told apart


def _pack(batches):
    """One row per batch: its sparse rows one after another."""
    for b in batches:
        positions, values = b.column("positions"), b.column("values")
        starts = positions.offsets.to_numpy().astype(np.int64)
        parts = (
            starts - starts[0], positions.flatten().to_numpy().astype(np.int32), values.flatten().to_numpy(),
            b.column("label").to_numpy().astype(np.int32), b.column("weight").to_numpy(),
        )
        names = [c.split()[0] for c in _BLOCK.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], names)


def packed(rows: DataFrame) -> DataFrame:
    """``rows`` (sparse features, label, weight) in blocks, dealt over the cores: a pass gives one gradient per core."""
    vector = F.unwrap_udt("features")
    flat = rows.select(vector["indices"].alias("positions"), vector["values"].alias("values"), F.col("label").cast("int").alias("label"), F.col("weight").cast("double").alias("weight"))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return flat.repartition(cores).mapInArrow(_pack, _BLOCK)


def _unpacked(batches):
    """The arrays of each block."""
    for b in batches:
        for row in zip(*b.columns):
            yield tuple(np.frombuffer(v.as_buffer(), t) for v, t in zip(row, _TYPES))


def _squares(batches, size: int) -> np.ndarray:
    """The weighted sum of squares of each feature, then that of the intercept."""
    total = np.zeros(size + 1)
    for starts, at, x, _, weights in _unpacked(batches):
        total[:-1] += np.bincount(at, x * x * np.repeat(weights, np.diff(starts)), size)
        total[-1] += weights.sum()
    return total


def _log_loss(batches, coefficients: np.ndarray) -> np.ndarray:
    """Gradient of the weighted log loss by ``coefficients`` (a row per class, the intercept last), then the loss.

    The last class is left out, as the rows of all classes add up to nothing: see ``_all_classes``.
    """
    g, loss = np.zeros_like(coefficients[:-1]), 0.0
    size = coefficients.shape[1] - 1
    for starts, at, x, labels, weights in _unpacked(batches):
        n = len(labels)
        owner = np.repeat(np.arange(n), np.diff(starts))
        z = np.stack([np.bincount(owner, x * c[at], n) + c[-1] for c in coefficients])
        z -= z.max(0)
        log_sum = np.log(np.exp(z).sum(0))
        loss += float((weights * (log_sum - z[labels, np.arange(n)])).sum())
        slope = np.exp(z - log_sum)
        slope[labels, np.arange(n)] -= 1
        slope *= weights
        for k in range(len(g)):
            g[k, :-1] += np.bincount(at, x * slope[k][owner], size)
        g[:, -1] += slope[:-1].sum(1)
    return np.append(g.ravel(), loss)


def _all_classes(gradient: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """The gradient for every class from that without the last one."""
    known = gradient.reshape(shape[0] - 1, shape[1])
    return np.vstack([known, -known.sum(0)])


def minimise(f: Callable, x: np.ndarray, tol: float, max_iter: int, curvature: np.ndarray | float = 1.0, memory: int = 10) -> tuple[np.ndarray, list[float]]:
    """L-BFGS for a convex ``f`` that returns value and gradient; the minimum and the value before and after each step.

    ``curvature`` is a guess at the second derivative by each part of ``x``; a good one saves steps, any gives the minimum.
    It ends once the gradient is at most ``tol`` times as long as ``x``, or rounding hides any further descent.
    """
    value, g = f(x)
    values, pairs = [value], []
    while len(values) <= max_iter and np.linalg.norm(g) > tol * max(1.0, np.linalg.norm(x)):
        direction, kept = -g, []
        for s, y, sy in reversed(pairs):
            kept.append(s @ direction / sy)
            direction = direction - kept[-1] * y
        direction = direction / curvature
        if pairs:
            _, y, sy = pairs[-1]
            direction = direction * (sy / (y @ (y / curvature)))
        for (s, y, sy), a in zip(pairs, reversed(kept)):
            direction = direction + (a - y @ direction / sy) * s
        slope, step = g @ direction, 1.0
        if -slope <= 1e-14 * abs(value):
            break
        for _ in range(20):
            new_value, new_g = f(x + step * direction)
            if new_value < value and new_value <= value + 1e-4 * step * slope:
                break
            # the lowest point of the parabola through what is known, within bounds
            step *= min(0.5, max(0.1, -slope * step / (2 * (new_value - value - slope * step))))
        else:
            break
        s, y = step * direction, new_g - g
        if s @ y > 0:
            pairs = [*pairs[1 - memory :], (s, y, s @ y)]
        x, value, g = x + s, new_value, new_g
        values.append(value)
    return x, values


def fit_logistic(rows: DataFrame, size: int, classes: int, C: float = 1.0, max_iter: int = 1000, tol: float = 1e-4) -> tuple[LogisticRegressionModel, list[float]]:
    """Minimise ``C * sum(weight * log loss) + ||coefficients||^2 / 2`` with free intercepts over ``rows``.

    ``rows`` has features of length ``size``, a label below ``classes`` and a weight.  Returns the model and the objective
    before and after each iteration.
    """
    context = rows.sparkSession.sparkContext
    blocks = packed(rows).persist()
    start = np.zeros((classes, size + 1))
    start[:, -1] = -50.0  # a class without rows stays improbable
    for r in rows.select("label").distinct().collect():
        start[int(r.label), -1] = 0.0

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        x = x.reshape(start.shape)
        shared = context.broadcast(x)
        total = sum_over_tasks(blocks, lambda batches: _log_loss(batches, shared.value))
        shared.destroy()
        g, coefficients = C * _all_classes(total[:-1], x.shape), x[:, :-1]
        g[:, :-1] += coefficients
        return float(C * total[-1] + (coefficients**2).sum() / 2), g.ravel()

    try:
        curvature = 1 + C * SPREAD * sum_over_tasks(blocks, lambda batches: _squares(batches, size))
        x, values = minimise(objective, start.ravel(), tol, max_iter, np.tile(curvature, classes))
    finally:
        blocks.unpersist()
    x = x.reshape(start.shape)
    matrix, intercepts = DenseMatrix(classes, size, x[:, :-1].ravel(order="F")), DenseVector(x[:, -1])
    name = LogisticRegressionModel.__name__
    made = JavaParams._new_java_obj(f"org.apache.spark.ml.classification.{name}", f"{name}_{rows.sparkSession.sparkContext._jvm.java.util.UUID.randomUUID()}", matrix, intercepts, classes, True)
    return LogisticRegressionModel(made), values
