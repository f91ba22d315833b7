"""Whiten embeddings: project them on their main axes of variance and scale each axis to variance one.

The axes are the leading eigenvectors of the covariance matrix. They are found by
Chebyshev-filtered subspace iteration, which never builds that matrix: each step
sends a thin block of directions ``Q`` to all tasks, which add up ``X'(XQ)`` over
their centred vectors. A polynomial recurrence of such passes damps the unwanted
part of the spectrum, QR and Rayleigh-Ritz then turn the block into eigenvectors,
and the iteration ends when the residuals certify them.

Components of the vectors are counted in 64ths, as integers, so that sums and
deviations are exact whatever the order of rows and tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import new_run_dir, ship_library

COMPONENTS = 32
STEPS, ORIGIN = 64, 1_000_000
#: Residuals, as a share of the largest eigenvalue, below which the iteration stops, and that it has to reach.
FINE, CERTIFIED = 2e-15, 1e-11
MAX_PASSES = 5000
#: A filter may raise one wanted direction by at most this factor over another, or the block would lose rank.
SPREAD = 1e7


class Axes(NamedTuple):
    """Axes of variance of ``n`` vectors: ``sums`` over their integer components, ``values`` falling, ``vectors`` in columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float


def integer_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is complete and finite, with the column ``x``: each entry as a whole number of 64ths.

    They are stored in the shared work folder, as every pass of the iteration reads them again.
    All vectors must have one length. Rows with another length than most (of equally frequent ones, the longest) are left out.
    """
    ship_library(rows.sparkSession)
    entry = F.col(vector)
    whole = entry.isNotNull() & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = rows.where(whole)
    usual = rows.groupBy(F.size(entry).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    scaled = F.transform(entry, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)
    path = new_run_dir(rows.sparkSession, "vectors")
    rows.where(F.size(entry) == (usual["size"] if usual else 0)).withColumn("x", scaled).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch["x"].flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(batch), len(flat) // max(len(batch), 1))


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Add up an array that ``part`` makes of each block of vectors: by task, then by groups of tasks, then over all."""
    groups = max(1, round(vectors.rdd.getNumPartitions() ** 0.5))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += part(_matrix(batch))
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for one in batch["total"]:
                total += np.frombuffer(one.as_py(), dtype).reshape(shape)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    parts = vectors.select("x").mapInArrow(partial, "total binary")
    if groups > 8:
        parts = parts.repartition(groups).mapInArrow(merge, "total binary")
    return sum((np.frombuffer(row.total, dtype).reshape(shape) for row in parts.collect()), np.zeros(shape, dtype))


def _lowest_value(apply: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 8) -> float:
    """A lower bound for the eigenvalues: the smallest one of a short Lanczos run, less its residual."""
    q = np.random.default_rng(1).standard_normal(size)
    q /= np.linalg.norm(q)
    basis, diagonal, beside = [q], [], []
    while True:
        w = apply(basis[-1][:, None])[:, 0]
        diagonal.append(w @ basis[-1])
        for _ in range(2):
            w -= np.array(basis).T @ (np.array(basis) @ w)
        rest = float(np.linalg.norm(w))
        if len(basis) == min(steps, size) or rest <= 1e-12 * abs(diagonal[0]):
            inner = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
            return max(0.0, float(np.linalg.eigvalsh(inner)[0]) - rest)
        beside.append(rest)
        basis.append(w / rest)


def main_axes(vectors: DataFrame, components: int = COMPONENTS) -> Axes:
    """The leading axes of variance of the column ``x``, at most ``components``.

    Axes without variance are left out, as nothing can scale them to one; so a table without vectors, or with equal ones
    only, has no axes.
    """
    first = vectors.select("x").first()
    size = len(first.x) if first else 0
    if not size:
        return Axes(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    count = _total(vectors, lambda x: np.concatenate(([len(x)], x.sum(axis=0))), (size + 1,), np.int64)
    n, sums = int(count[0]), count[1:]
    total = float(_total(vectors, lambda x: (((n * x - sums) / n) ** 2).sum(axis=0), (size,), np.float64).sum() / n)

    def apply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = (n * x - sums) / n
            return centred.T @ (centred @ block)
        return _total(vectors, part, block.shape, np.float64) / n

    wanted = min(components, size)
    width = min(size, wanted + max(8, wanted // 2))
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    low = _lowest_value(apply, size) if width < size else 0.0
    passes, best = 0, np.inf
    while True:
        image = apply(block)
        passes += 1
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        rest = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        if rest <= FINE or (rest <= CERTIFIED and rest > best / 2) or values[0] <= 0:
            break
        if passes > MAX_PASSES:
            raise RuntimeError(f"no axes certified after {passes} passes: residual {rest:.1e}")
        best = min(best, rest)
        # damp the interval between the lowest eigenvalue and the block's least one
        centre, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-9 * values[0])
        growth = np.arccosh(max(1.0, (values[0] - centre) / half)) - np.arccosh(max(1.0, (values[wanted - 1] - centre) / half))
        degree = int(np.clip(np.log(SPREAD) / max(growth, 1e-9), 1, 12))
        before, now = block, (image - centre * block) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (apply(now) - centre * now) / half - before
            passes += 1
        block = np.linalg.qr(now)[0]
    kept = int((values[:wanted] > size * 1e-13 * max(values[0], 0)).sum())
    return Axes(n, sums, values[:kept], block[:, :kept], total)


def whiten(vectors: DataFrame, axes: Axes) -> DataFrame:
    """Add to each vector ``whitened``, its coordinates on the axes with variance one, and its exact ``deviation``.

    ``deviation`` is the squared distance from the mean, times n squared, in integers. The job fails if it exceeds a long.
    """
    n, sums, scaled = axes.n, axes.sums, axes.vectors / np.sqrt(axes.values)
    others = [c for c in vectors.columns if c not in ("x", "deviation", "whitened")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = n * _matrix(batch) - sums
            if len(far) and float(np.abs(far).max()) ** 2 * far.shape[1] >= 2 ** 63:
                raise OverflowError("a deviation doesn't fit a long; whiten fewer vectors at a time")
            ends = np.arange(len(batch) + 1, dtype=np.int32) * scaled.shape[1]
            coordinates = pa.ListArray.from_arrays(pa.array(ends), pa.array((far / n @ scaled).ravel()))
            yield pa.record_batch([*(batch[c] for c in others), pa.array((far * far).sum(axis=1)), coordinates],
                                  names=[*others, "deviation", "whitened"])

    schema = vectors.select(*others).schema.add("deviation", T.LongType()).add("whitened", T.ArrayType(T.DoubleType()))
    return vectors.select(*others, "x").mapInArrow(run, schema)


def identity_error(vectors: DataFrame, axes: Axes) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    n, sums, scaled, k = axes.n, axes.sums, axes.vectors / np.sqrt(axes.values), len(axes.values)

    def part(x: np.ndarray) -> np.ndarray:
        white = (n * x - sums) / n @ scaled
        return np.vstack((white.T @ white, white.sum(axis=0)))

    total = _total(vectors, part, (k + 1, k), np.float64) / n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max(initial=0.0))
