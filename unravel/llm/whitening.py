"""Whitening of embeddings: principal components of unit variance, found incrementally.

1. *Update.*  Each partition keeps the eigendecomposition of the scatter of the
   vectors it has read.  A block of vectors is centred and reduced by QR to as
   many rows as there are dimensions, which have the same scatter; every row, and
   the step between the old and the new mean, is then a rank-one update.
2. *Combine.*  Two partitions' decompositions are merged by one such update for
   each component of the second, and one for the distance of the means.  A tree of
   tasks does this, so none reads more than ``FAN_IN`` of them.
3. *Refine.*  One pass projects all vectors on the basis found and sums their exact
   covariance there; its eigenvectors correct what rounding left (Rayleigh-Ritz).

A rank-one update solves the secular equation for the new eigenvalues.  Components
that the update doesn't touch, and all but one of equal eigenvalues, are deflated.

The driver holds a mean and a square matrix of the vectors' dimensions, no vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unravel.llm.frames import stored, unused

COMPONENTS = 32
#: Decompositions that one task merges.
FAN_IN = 16
#: Vectors that are centred and reduced together.
BLOCK = 4096
_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny
_SPECTRUM = "n long, sums array<double>, energy array<double>, basis array<double>"


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(d) + z z' for ascending distinct ``d`` and non-zero ``z``.

    Each root is given as the index of the nearest pole and its distance from it,
    which keeps small distances exact.  It is bisected on a logarithmic scale.
    """
    k = len(d)
    gaps = np.append(np.diff(d), z @ z)
    weights = z * z
    middle = 1 + (weights / (d - d[:, None] - (gaps / 2)[:, None])).sum(1)
    from_left = (middle >= 0) | (np.arange(k) == k - 1)
    pole = np.arange(k) + ~from_left
    sign = np.where(from_left, 1.0, -1.0)
    shifted = d - d[pole][:, None]
    low, high = np.full(k, _TINY), np.where(np.arange(k) == k - 1, gaps, gaps / 2)
    for _ in range(66):
        step = np.sqrt(low) * np.sqrt(high)
        value = 1 + (weights / (shifted - (sign * step)[:, None])).sum(1)
        beyond = (value >= 0) == from_left
        high, low = np.where(beyond, step, high), np.where(beyond, low, step)
    return pole, sign * high


def rank_one_update(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of ``basis diag(values) basis' + vector vector'``."""
    z = basis.T @ vector
    tolerance = 8 * _EPS * max(values[-1], z @ z)
    if not tolerance:
        return values, basis
    basis = basis.copy()
    # Equal eigenvalues: reflect their components so that the vector has a part in one of them only.
    edges = np.flatnonzero(np.concatenate([[True], np.diff(values) > tolerance, [True]]))
    for a, b in zip(edges[:-1], edges[1:]):
        size = np.linalg.norm(z[a:b])
        if b - a > 1 and size:
            mirror = z[a:b].copy()
            mirror[-1] += np.copysign(size, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            basis[:, a:b] -= 2 * np.outer(basis[:, a:b] @ mirror, mirror)
            z[a : b - 1], z[b - 1] = 0, -np.copysign(size, z[b - 1])
    live = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tolerance)
    if not len(live):
        return values, basis
    d, part = values[live], z[live]
    pole, offset = secular_roots(d, part)
    # Distance of each root (column) from each pole (row), and the vector for which these roots are exact.
    away = (d[pole] - d[:, None]) + offset
    between = d - d[:, None] + np.eye(len(d))
    ratio = np.abs(away / np.where(np.eye(len(d), dtype=bool), 1, between))
    exact = np.copysign(np.exp(np.log(np.maximum(ratio, _TINY)).sum(1) / 2), part)
    turned = exact[:, None] / away
    basis[:, live] = basis[:, live] @ (turned / np.linalg.norm(turned, axis=0))
    values = values.copy()
    values[live] = d[pole] + offset
    order = np.argsort(values)
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number of vectors, their sum, and the eigendecomposition of their scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` vectors with these sums, whose centred scatter is that of ``rows``."""
        if self.n:
            step = (sums / n - self.sums / self.n) * np.sqrt(self.n * n / (self.n + n))
            rows = np.vstack([rows, step])
        for row in rows:
            self.values, self.basis = rank_one_update(self.values, self.basis, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def record(self) -> pa.RecordBatch:
        columns = [pa.array([self.n], pa.int64()), *(pa.array([x.ravel()], pa.list_(pa.float64())) for x in (self.sums, self.values, self.basis))]
        return pa.RecordBatch.from_arrays(columns, names=["n", "sums", "energy", "basis"])


@dataclass
class Whitening:
    """A fitted whitening: ``(vector - sums / n) @ projection`` has uncorrelated entries of unit variance."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.sums)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def usable(vector: Column) -> Column:
    """True for a vector without null, infinite or undefined entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def spectrum(vectors: DataFrame, dimensions: int) -> Spectrum:
    """The eigendecomposition of the scatter of the one column of ``vectors``."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(dimensions)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = _matrix(batch.column(0).slice(at, BLOCK), dimensions)
                centred = block - block.mean(0)
                own.add(len(block), block.sum(0), np.linalg.qr(centred, mode="r") if len(block) > dimensions else centred)
        if own.n:
            yield own.record()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(dimensions)
        for batch in batches:
            for row in batch.to_pylist():
                parts = np.array(row["basis"]).reshape(dimensions, dimensions) * np.sqrt(np.maximum(row["energy"], 0))
                own.add(row["n"], np.array(row["sums"]), parts.T)
        if own.n:
            yield own.record()

    found = stored(vectors.mapInArrow(update, _SPECTRUM), "spectra")
    count = found.count()
    while count > 1:
        count = -(-count // FAN_IN)
        found = stored(found.repartition(count).mapInArrow(merge, _SPECTRUM), "spectra")
    rows = found.collect()
    if not rows:
        return Spectrum.empty(dimensions)
    return Spectrum(rows[0].n, np.array(rows[0].sums), np.array(rows[0].energy), np.array(rows[0].basis).reshape(dimensions, dimensions))


def projected_covariance(vectors: DataFrame, n: int, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Covariance of ``(vector - mean) @ projection`` over all ``n`` vectors, centred before multiplying."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((projection.shape[1],) * 2)
        for batch in batches:
            own = (_matrix(batch.column(0), len(mean)) - mean) @ projection
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["entry", "value"])

    entries = vectors.mapInArrow(add, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(projection.shape[1] ** 2)
    for entry, value in entries:
        out[entry] = value
    return out.reshape((projection.shape[1],) * 2) / max(n, 1)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening to the one column of ``vectors``, whose vectors must be usable and of one length.

    Components without variance are left out, so there may be fewer than asked for.  None for an empty table.
    """
    first = vectors.select(F.size(F.col(vectors.columns[0]))).first()
    if first is None:
        return None
    rough = spectrum(vectors, first[0])
    mean = rough.sums / rough.n
    values, turn = np.linalg.eigh(projected_covariance(vectors, rough.n, mean, rough.basis))
    trace = values.sum()
    order = [i for i in np.argsort(-values)[:components] if values[i] > len(values) * _EPS * trace]
    return Whitening(rough.n, rough.sums, (rough.basis @ turn[:, order]) / np.sqrt(values[order]), values[order] / trace if trace else values[order])


def same_length(docs: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """The rows whose vector is usable and has the most frequent length (ties: the larger one)."""
    good = docs.where(usable(F.col(vector_column)))
    length = F.size(F.col(vector_column))
    top = good.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return good.where(length == top["length"]) if top else good


def whitened(docs: DataFrame, model: Whitening | None, vector_column: str = "embedding", into: str = "whitened") -> DataFrame:
    """``docs`` with the column ``into``: the whitened vector, largest component first.

    A vector that is null, of another length, or has null or non-finite entries gives null.
    """
    values = F.col(vector_column).cast("array<double>")
    if model is None:
        return docs.withColumn(into, F.lit(None).cast("array<double>"))
    mean, projection, width = model.sums / model.n, model.projection, model.projection.shape[1]

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        known = vectors.is_valid()
        own = (_matrix(vectors.filter(known), len(mean)) - mean) @ projection
        sizes = np.where(known.to_numpy(zero_copy_only=False), width, 0)
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32(), mask=np.append(~known.to_numpy(zero_copy_only=False), False))
        return pa.ListArray.from_arrays(offsets, pa.array(own.ravel()))

    fits = usable(values) & (F.size(values) == model.dimensions)
    return docs.withColumn(into, project(F.when(fits, values)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity, measured over all of them."""
    found = projected_covariance(vectors, model.n, model.sums / model.n, model.projection)
    return float(np.abs(found - np.eye(len(found))).max(initial=0))


def component_scores(docs: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: whitened value, share of the variance, and how far the fit is from white.

    ``deviation`` is the squared distance from the mean times n squared, exact
    for whole-numbered vectors; it fails rather than overflow 64 bits.  Rows
    with unusable vectors, or of another length than most, are left out; rows
    that repeat an id each count.  An empty table gives no rows.
    """
    rows = same_length(docs.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")), "vector")
    vectors = rows.select("vector")
    model = fit(vectors, components)
    n, sums, explained, error = (model.n, model.sums, model.explained, identity_error(vectors, model)) if model else (0, np.zeros(0), np.zeros(0), 0.0)
    total = F.array(*(F.lit(int(s)) for s in sums)).cast("array<bigint>")
    apart = F.zip_with(F.col("vector").cast("array<bigint>"), total, lambda x, s: n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda sum_, x: sum_ + x * x)
    scored = whitened(rows.withColumn("deviation", deviation), model, "vector")
    shares = F.array(*(F.lit(float(e)) for e in explained)).cast("array<double>")
    return scored.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        F.col("vec_id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
