"""Whitening of embeddings by the leading principal components of their distinct values.

Embeddings are put on an integer grid, so that equal vectors can be told and sums
are exact.  The components are eigenvectors of the covariance over the distinct
vectors.  Jacobi-Davidson finds them without ever forming the covariance: Spark
multiplies it with a block of vectors by passing over the data, and the driver
holds only that block and a small search space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.llm.staging import staged

COMPONENTS = 16
GRID = 64
OFFSET = 1_000_000
# Vectors packed into one stored value.
BLOCK_ROWS = 4096
# MINRES steps for each correction; every step is a pass over the data.
INNER_STEPS = 5
# A residual of this share of the largest eigenvalue is rounding error.
PRECISION = 1e-14

Product = Callable[[np.ndarray], np.ndarray]


def _minres(product: Product, shifts: np.ndarray, locked: np.ndarray, ritz: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve the projected correction equation of each column of ``ritz`` roughly, all side by side."""

    def project(block: np.ndarray) -> np.ndarray:
        block = block - locked @ (locked.T @ block)
        return block - ritz * (ritz * block).sum(axis=0)

    def safe(divisor: np.ndarray) -> np.ndarray:
        return np.where(divisor == 0, np.inf, divisor)

    rest = project(target)
    beta = np.linalg.norm(rest, axis=0)
    v, v_old, eta = rest / safe(beta), np.zeros_like(rest), beta
    w, w_old, x = np.zeros_like(rest), np.zeros_like(rest), np.zeros_like(rest)
    cos, cos_old = np.ones_like(beta), np.ones_like(beta)
    sin, sin_old = np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        image = project(product(v) - v * shifts)
        alpha = (v * image).sum(axis=0)
        image = image - v * alpha - v_old * beta
        beta_new = np.linalg.norm(image, axis=0)
        delta = cos * alpha - cos_old * sin * beta
        length = safe(np.hypot(delta, beta_new))
        w, w_old = (v - w_old * (sin_old * beta) - w * (sin * alpha + cos_old * cos * beta)) / length, w
        cos, cos_old = delta / length, cos
        sin, sin_old = beta_new / length, sin
        x = x + w * (cos * eta)
        eta = -sin * eta
        v, v_old, beta = image / safe(beta_new), v, beta_new
    return project(x)


def _new_directions(block: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal columns of ``known``."""
    for _ in range(2):
        block = block - known @ (known.T @ block)
        block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, sizes > 1e-8]
    left = left - known @ (known.T @ left)
    return np.linalg.qr(left)[0]


def leading_eigenpairs(product: Product, size: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix.

    ``product`` multiplies the matrix with a block of columns.  Pairs are locked
    when their residual is down to rounding error.
    """
    count = min(count, size)
    rng = np.random.default_rng(seed)
    basis = np.linalg.qr(rng.standard_normal((size, min(size, count + count // 4 + 1))))[0]
    image = product(basis)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    while True:
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = count - len(values)
        residual = image[:, :wanted] - basis[:, :wanted] * theta[:wanted]
        errors = np.linalg.norm(residual, axis=0)
        # A search space that fills all dimensions leaves nothing but rounding error.
        whole = basis.shape[1] + len(values) == size
        scale = max([*values, *theta[:1]])
        done = wanted if whole else int(np.cumprod(errors <= PRECISION * scale * np.sqrt(size)).sum())
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, theta[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        open_pairs = slice(done, wanted)
        target = -residual[:, open_pairs]
        correction = _minres(product, theta[open_pairs], locked, basis[:, open_pairs], target)
        basis, image = basis[:, done:], image[:, done:]
        if basis.shape[1] > 4 * count:
            basis, image = basis[:, : 2 * count], image[:, : 2 * count]
        known = np.hstack([locked, basis])
        added = _new_directions(correction, known)
        if not added.shape[1]:
            added = _new_directions(rng.standard_normal((size, 1)), known)
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            rows = _matrix(batch.column(0).slice(start, BLOCK_ROWS))
            yield pa.record_batch([pa.array([len(rows)]), pa.array([rows.tobytes()])], names=["n", "rows"])


class FitList:
    """The distinct vectors, stored in blocks, with sums over all of them."""

    def __init__(self, vectors: DataFrame):
        self.blocks = staged(vectors.distinct().mapInArrow(_pack, "n long, rows binary"), "fit-list")
        self.n = self.blocks.agg(F.sum("n")).first()[0] or 0
        self.sums = self.total(lambda rows: rows.sum(axis=0), "long") if self.n else np.zeros(0, np.int64)
        self.mean = self.sums / max(self.n, 1)

    def total(self, value: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """The sum of ``value`` over all blocks; Spark adds it up entry by entry."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                for n, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    part = value(np.frombuffer(packed, np.int64).reshape(n, -1))
                    found = part if found is None else found + part
            if found is not None:
                found = np.ravel(found)
                yield pa.record_batch([pa.array(np.arange(len(found))), pa.array(found)], names=["i", "value"])

        # One partial sum for each core of the cluster, however large the list is.
        tasks = self.blocks.coalesce(self.blocks.sparkSession.sparkContext.defaultParallelism)
        parts = tasks.mapInArrow(run, f"i long, value {kind}")
        rows = parts.groupBy("i").agg(F.sum("value").alias("value")).orderBy("i").collect()
        return np.array([row.value for row in rows])

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        mean, n = self.mean, self.n

        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ block)

        return self.total(part).reshape(block.shape) / n


@dataclass(frozen=True)
class Whitening:
    """``values`` are the eigenvalues of the components, ``vectors`` their unit columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def _on_grid(vector: str) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID) + OFFSET)


def _usable(rows: DataFrame, vector: str) -> DataFrame:
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return rows.where(F.col(vector).isNotNull() & ~odd)


def fit_whitening(embeddings: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from all distinct vectors of a table.

    Vectors that are null or hold null or non-finite entries are left out; the
    others must have one length.  Directions without variance are no components,
    so there may be fewer than asked for, and none in an empty table.
    """
    fit = FitList(_usable(embeddings, vector_col).select(_on_grid(vector_col).alias("x")))
    mean = fit.mean
    if not fit.n or not len(fit.sums):
        return Whitening(fit.n, fit.sums, np.zeros(0), np.zeros((len(fit.sums), 0)), 0.0, 0.0)
    values, vectors = leading_eigenpairs(fit.covariance_times, len(fit.sums), components)
    real = values > len(fit.sums) * np.finfo(float).eps * values[0]
    values, vectors = values[real], vectors[:, real]
    trace = fit.total(lambda rows: np.square(rows - mean).sum(keepdims=True))[0] / fit.n
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ fit.covariance_times(scaled) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(fit.n, fit.sums, values, vectors, float(trace), float(error))


def whiten(
    embeddings: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each vector's coordinates along the components, scaled to unit variance.

    Returns ``id, deviation, whitened`` for each usable row: ``deviation`` is the
    exact squared distance from the mean times ``n`` squared, and fails if it
    passes 64 bits; ``whitened`` has an entry for each component.  Rows that
    repeat an id each have a result; other columns are ignored.
    """
    scaled, n, sums = fitted.vectors / np.sqrt(fitted.values), fitted.n, fitted.sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = _matrix(batch.column(1))
                away = rows * n - sums
                if np.square(away.astype(float)).sum(axis=1).max(initial=0) > 2.0**63 - 2**20:
                    raise OverflowError("a deviation passes 64 bits")
                found = (rows - sums / n) @ scaled
                yield pa.record_batch(
                    [batch.column(0), pa.array(np.square(away).sum(axis=1)), pa.array(list(found), pa.list_(pa.float64()))],
                    names=[id_col, "deviation", "whitened"],
                )

    rows = _usable(embeddings, vector_col).select(id_col, _on_grid(vector_col).alias("x"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, deviation long, whitened array<double>")
