"""Whitening of integer vectors by their leading principal components.

The covariance matrix V is never built.  A block of orthonormal columns Q is
refined by products V Q, each one pass over the centred vectors.  Between two
Rayleigh-Ritz steps a Chebyshev polynomial of V is applied to the block by its
recurrence; it stays small on the unwanted part of the spectrum and grows fast
above it.  Converged columns are locked.  A last pass over the finished
components certifies them and measures how far the result is from white.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.mapping import map_column
from citeweave.session import materialize

GUARD = 24  # columns kept beside the wanted ones, which widen the gap to the unwanted spectrum
DEGREE = 12  # most passes between two Rayleigh-Ritz steps
GROWTH = 1e10  # most that a polynomial may favour one column of the block over another
TOLERANCE = 1e-13  # residual of a converged component, relative to the largest eigenvalue
ROUNDS = 200
NO_VARIANCE = 1e-10  # components below this share of the largest eigenvalue are rounding noise
BLOCK = 8192


@dataclass
class Whitening:
    """Components (columns of ``axes``) with their eigenvalues, the fitted vectors' number and sums, and the fit's quality."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; large means cancel as integers, before anything is rounded."""
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        return (x - whole) - rest / max(self.n, 1)


def complete(vector: Column) -> Column:
    """Whether a vector is there and has no null or non-finite entry."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _rows(vectors: pa.Array) -> np.ndarray:
    """A matrix of the vectors of an Arrow list column."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(batch.column(0).offsets.to_numpy())
        edges = np.flatnonzero(np.diff(sizes)) + 1  # a block holds vectors of one length
        for start, end in zip([0, *edges], [*edges, len(sizes)], strict=True):
            for first in range(start, end, BLOCK):
                x = _rows(batch.column(0).slice(first, min(BLOCK, end - first)))
                yield pa.RecordBatch.from_arrays([pa.array([x.shape[1]], pa.int32()), pa.array([x.tobytes()], pa.binary())],
                                                 names=["length", "block"])


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], length: int, kind: type) -> np.ndarray | None:
    """Sum of ``part`` over all blocks: within each task, then within groups of tasks, then at the driver."""
    def added(read: Callable[[pa.Buffer], np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for value in batch.column(0):
                    total = read(value.as_buffer()) if total is None else total + read(value.as_buffer())
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])
        return run

    groups = isqrt(len(blocks.inputFiles())) + 1
    parts = blocks.select("block").mapInArrow(added(lambda b: part(np.frombuffer(b, np.int64).reshape(-1, length))), "total binary")
    sums = parts.repartition(groups).mapInArrow(added(lambda b: np.frombuffer(b, kind)), "total binary").collect()
    return sum(np.frombuffer(row.total, kind) for row in sums) if sums else None


def _ritz(block: np.ndarray, product: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rayleigh-Ritz: eigenvalues within the block, falling, with the block and its product turned to match."""
    inner = block.T @ product
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    return values[::-1], block @ turn[:, ::-1], product @ turn[:, ::-1]


def _leading(multiply: Callable[[np.ndarray], np.ndarray], size: int, trace: float, wanted: int) -> np.ndarray:
    """The eigenvectors of the ``wanted`` largest eigenvalues, as columns, from products with the matrix alone."""
    locked = np.zeros((size, 0))
    locked_sum, largest = 0.0, 0.0
    block = np.linalg.qr(np.random.default_rng(7).normal(size=(size, min(size, wanted + GUARD))))[0]
    for _ in range(ROUNDS):
        values, block, product = _ritz(block, multiply(block))
        largest = max(largest, values[0])
        short = np.linalg.norm(product - block * values, axis=0) > TOLERANCE * largest
        done = int(np.argmax(short)) if short.any() else len(values)
        locked, locked_sum = np.hstack([locked, block[:, :done]]), locked_sum + values[:done].sum()
        if locked.shape[1] >= wanted:
            return locked[:, :wanted]
        values, block, product = values[done:], block[:, done:], product[:, done:]
        # The unwanted eigenvalues lie below the block's least; their known sum bounds them from below.
        cut, left = max(values[-1], 1e-12 * largest), size - locked.shape[1] - len(values)
        low = min(max(trace - locked_sum - values.sum() - (left - 1) * cut, 0.0), 0.99 * cut) if left else 0.0
        middle, radius = (cut + low) / 2, (cut - low) / 2
        first = ratio = radius / max(values[0] - middle, radius)
        steps = int(np.clip(np.log(GROWTH) / max(np.arccosh(1 / first), 1e-9), 1, DEGREE))
        before, block = block, (product - middle * block) * (first / radius)
        for _ in range(steps - 1):
            block -= locked @ (locked.T @ block)
            following = 1 / (2 / first - ratio)
            before, block = block, (multiply(block) - middle * block) * (2 * following / radius) - before * (ratio * following)
            ratio = following
        for _ in range(2):
            block = np.linalg.qr(block - locked @ (locked.T @ block))[0]
    raise RuntimeError(f"{locked.shape[1]} of {wanted} components converged in {ROUNDS} rounds")


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32) -> Whitening:
    """Fit the leading components of a column of integer vectors (array<bigint>, all of one length, without nulls).

    Every row counts, repeated ones too.  Components without variance are left
    out, so equal vectors, a single one or none give no component.
    """
    packed = vectors.select(F.col(column).alias("vector")).where(F.size("vector") > 0)
    blocks = materialize(packed.mapInArrow(_pack, "length int, block binary"), "vector-blocks")
    lengths = [row.length for row in blocks.select("length").distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError(f"vectors must have one length, found {sorted(lengths)}")
    none = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    if not lengths:
        return none
    size = lengths[0]
    sums = _total(blocks, lambda x: np.append(x.sum(0), len(x)), size, np.int64)
    none.n, none.sums, none.axes = int(sums[-1]), sums[:-1], np.zeros((size, 0))
    centred = none.centred

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ block)
        return _total(blocks, part, size, np.float64).reshape(block.shape) / none.n

    trace = float(_total(blocks, lambda x: np.array([np.square(centred(x)).sum()]), size, np.float64)[0]) / none.n
    if not trace:
        return none
    axes = _leading(multiply, size, trace, min(components, size))
    values, axes, product = _ritz(axes, multiply(axes))
    kept = values > NO_VARIANCE * values[0]
    values, axes = values[kept], axes[:, kept]
    white = axes.T @ product[:, kept] / np.sqrt(np.outer(values, values))
    return Whitening(none.n, none.sums, axes, values, values / trace, float(np.abs(white - np.eye(len(values))).max()))


def add_whitened(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened`` (array<double>, one entry per component) and ``deviation`` (bigint).

    ``deviation`` is the exact sum over all dimensions of (n x - S)², where n
    is the number of fitted vectors and S their sum; it is null where it
    exceeds 64 bits.
    """
    whole, rest = np.divmod(model.sums, max(model.n, 1))

    def compute(values: pa.Array) -> list:
        x = _rows(values)
        if not x.shape[1]:
            return [pa.array([[]] * len(x), pa.list_(pa.float64())), pa.array([0] * len(x), pa.int64())]
        white = model.centred(x) @ (model.axes / np.sqrt(model.values))
        away = x - whole
        if len(x) and (float(np.abs(away).max()) + 1) ** 2 * float(model.n) ** 2 * x.shape[1] >= 2.0 ** 62:
            exact = (np.square(away.astype(object) * model.n - rest)).sum(1)
            deviation = [value if value < 2 ** 63 else None for value in exact]
        else:
            deviation = np.square(away * model.n - rest).sum(1)
        places = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
        return [pa.ListArray.from_arrays(pa.array(places), pa.array(white.ravel())), pa.array(deviation, pa.int64())]

    return map_column(vectors, column, compute, "whitened array<double>, deviation long")
