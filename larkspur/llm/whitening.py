"""Whitening of embeddings along their strongest components, found by filtered subspace iteration.

The covariance matrix V is never built.  Each step sends a block of a few vectors Q to all tasks,
which return their share of XᵀXQ over centred rows X.  A Chebyshev polynomial of V, worked out by
its recurrence over such passes, damps the part of the spectrum below the block and lets the wanted
part grow.  QR and Rayleigh-Ritz then give new estimates, and the search ends when the residual
VQ - Qe certifies all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import stored

BLOCK_BYTES = 8 << 20
GUARD = 16  # vectors iterated besides the wanted ones; more need fewer passes
DEGREE = 8
CERTIFIED = 1e-12  # largest residual, as a share of the largest eigenvalue
ROUNDS = 100

Product = Callable[[np.ndarray], np.ndarray]


class Eigen(NamedTuple):
    values: np.ndarray
    vectors: np.ndarray


def _chebyshev(times: Product, block: np.ndarray, first: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A polynomial of V times ``block`` that stays small from ``low`` to ``high``; ``first`` is V times ``block``.

    It is scaled by its value at ``top``, so that nothing overflows.
    """
    centre, half = (high + low) / 2, (high - low) / 2
    scale = start = half / (top - centre)
    before, now = block, (first - centre * block) * scale / half
    for _ in range(degree - 1):
        following = 1 / (2 / start - scale)
        before, now = now, 2 * following / half * (times(now) - centre * now) - scale * following * before
        scale = following
    return now


def _ritz(block: np.ndarray, product: np.ndarray) -> tuple[Eigen, np.ndarray]:
    """The best eigenpairs within an orthonormal block, largest first, and V times the vectors."""
    values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
    turn = turn[:, ::-1]
    return Eigen(values[::-1], block @ turn), product @ turn


def _lowest(block: np.ndarray, first: np.ndarray, times: Product) -> float:
    """An estimate of the smallest eigenvalue, from two products with the block."""
    both = np.hstack((block, first))
    basis, sizes, _ = np.linalg.svd(both, full_matrices=False)
    basis = basis[:, sizes > 1e-8 * sizes[0]]
    return max(0.0, float(np.linalg.eigvalsh(basis.T @ times(basis))[0]))


def strongest(times: Product, dims: int, wanted: int, seed: int = 0) -> Eigen:
    """The ``wanted`` largest eigenpairs of a positive matrix that is known by its products only."""
    size = min(dims, wanted + GUARD)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, size)))[0]
    found, product = _ritz(block, times(block))
    low = _lowest(found.vectors, product, times) if size < dims else 0.0
    for _ in range(ROUNDS):
        top, high = found.values[0], found.values[-1]
        residual = np.linalg.norm(product - found.vectors * found.values, axis=0)[:wanted]
        if residual.max() <= CERTIFIED * top:
            return Eigen(found.values[:wanted], found.vectors[:, :wanted])
        if high <= low:  # something below the estimate has grown, so the estimate was too high
            low = 0.0
        filtered = product
        if 0 <= low < high < top:
            filtered = _chebyshev(times, found.vectors, product, low, high, top, DEGREE)
        block = np.linalg.qr(filtered)[0]
        found, product = _ritz(block, times(block))
    raise ArithmeticError(f"the eigenvectors are not certified after {ROUNDS} rounds: residual {residual.max():.2g}, eigenvalue {top:.2g}")


class CentredVectors:
    """Whole-number vectors in blocks of a stored table, with passes over them."""

    def __init__(self, blocks: DataFrame, dims: int) -> None:
        self.blocks, self.dims = blocks, dims
        self.n = int(blocks.agg(F.sum("n")).first()[0] or 0)
        self.sums = self._added(lambda x: x.sum(0)[:, None], "long")[:, 0] if self.n else np.zeros(dims, np.int64)
        self.mean = self.sums / max(1, self.n)

    def _added(self, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        """The sum of ``part``, with one row for each dimension, over all blocks."""
        dims = self.dims

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(part(np.frombuffer(block, np.int64).reshape(-1, dims)) for batch in batches for block in batch.column(0).to_pylist())
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), *map(pa.array, total.T)], names)

        width = part(np.zeros((1, dims), np.int64)).shape[1]
        names = ["dimension", *(f"y{i}" for i in range(width))]
        shares = self.blocks.select("x").mapInArrow(add, f"dimension int, {', '.join(f'{name} {kind}' for name in names[1:])}")
        found = shares.groupBy("dimension").agg(*(F.sum(name).alias(name) for name in names[1:])).toArrow().sort_by("dimension")
        return np.stack([found.column(name).to_numpy() for name in names[1:]], 1)

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``block``."""
        mean = self.mean

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return self._added(part, "double") / self.n

    def trace(self) -> float:
        mean = self.mean
        return float(self._added(lambda x: ((x - mean) ** 2).sum(0)[:, None], "double").sum() / self.n)


def _blocks(rows: DataFrame, dims: int, scale: float, shift: int) -> DataFrame:
    """``n`` ids and their vectors as whole numbers ``x`` in each row."""
    kind = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_BYTES // (8 * max(1, dims)))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                values = batch.column("vector").flatten().to_numpy().astype(np.float64)
                x = np.floor(scale * values).astype(np.int64) + shift
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id"))
                yield pa.RecordBatch.from_arrays([ids, pa.array([batch.num_rows], pa.int64()), pa.array([x.tobytes()], pa.binary())], ["ids", "n", "x"])

    return stored(rows.mapInArrow(pack, f"ids array<{kind}>, n long, x binary"), "vectors")


def whiten(
    vectors: DataFrame, components: int = 8, scale: float = 1024, shift: int = 100_000, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every vector projected on the strongest components of all, each with variance one.

    An entry ``c`` counts as the whole number floor(``scale`` * c) + ``shift``, so sums are exact.
    Vectors that are null, empty or hold a null, NaN or infinity are left out, as are those of another
    length than most have (of lengths as frequent, the longest).  One row for each vector and
    component, from 1: the id, ``component``, ``n`` (vectors), ``deviation`` (sum of (n * x -
    sum of x)² over dimensions, exact; null if it exceeds 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the covariance of
    ``whitened`` is from the identity at most).  There are no more components than dimensions
    with variance.  Rows that repeat an id count each.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(vector.isNotNull() & (F.size(vector) > 0) & finite)
    lengths = rows.groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = lengths["dims"] if lengths else 0
    blocks = _blocks(rows.filter(F.size(vector) == dims), dims, scale, shift)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    centred = CentredVectors(blocks, dims)
    trace = centred.trace() if centred.n else 0.0
    if not trace:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)

    found = strongest(centred.times, dims, min(components, dims))
    varied = found.values > 1e-10 * found.values[0]
    values, turn = found.values[varied], found.vectors[:, varied] / np.sqrt(found.values[varied])
    identity_error = float(np.abs(turn.T @ centred.times(turn) - np.eye(len(values))).max())
    n, sums, mean, explained = centred.n, centred.sums, centred.mean, values / trace
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in enumerate(batch.column("x").to_pylist()):
                x = np.frombuffer(block, np.int64).reshape(-1, dims)
                away = n * x - sums
                fits = (away.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-12)
                deviation = np.where(fits, (away * away).sum(1), 0)
                row, k = np.divmod(np.arange(len(x) * len(values)), len(values))
                columns = [
                    batch.column("ids")[at].values.take(pa.array(row)), pa.array(k + 1, pa.int32()), pa.array(np.full(len(row), n)),
                    pa.array(deviation[row], mask=~fits[row]), pa.array(((x - mean) @ turn).ravel()), pa.array(explained[k]), pa.array(np.full(len(row), identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    return blocks.select("ids", "x").mapInArrow(project, schema).withColumnRenamed("id", id_col)
