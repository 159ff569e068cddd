"""Whitening of embeddings by an incrementally built eigendecomposition.

Every partition keeps the spectrum of its scatter matrix and updates it vector
by vector: a centred rank-one update moves the eigenvalues to the roots of a
secular equation.  Spectra of partitions are combined in the same way, one
eigenpair after the other.  A last pass over all vectors projects their
covariance on the found basis and solves the small problem that is left
(Rayleigh-Ritz), so that rounding errors of the many updates don't remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.llm import textbytes as tb
from meridian.session import run_dir

MERGED = 8  # spectra combined in one task
_EPS = np.finfo(float).eps
_SPECTRUM = "part long, n long, mean array<double>, scatter array<double>, basis array<double>"


@dataclass
class Whitening:
    """What maps a vector to uncorrelated components of variance 1.

    ``n`` vectors with sums ``total`` were fitted; the columns of ``basis`` are
    the components, by falling ``variance``.
    """

    n: int
    total: np.ndarray
    basis: np.ndarray
    variance: np.ndarray

    def apply(self, vectors: np.ndarray, components: int) -> np.ndarray:
        """Rows of ``vectors`` in the first components; one without variance is 0."""
        variance = self.variance[:components]
        scale = np.where(variance > 0, 1 / np.sqrt(np.where(variance > 0, variance, 1)), 0)
        return centred(vectors, self.n, self.total) @ self.basis[:, :components] * scale


def centred(vectors: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """Vectors less their mean; whole numbers are subtracted without rounding."""
    if vectors.dtype.kind == "i" and n * max(1, int(np.abs(vectors).max(initial=0))) < 1 << 62:
        return (n * vectors - total) / n
    return vectors - total / n


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[i] - root[j]`` for the roots of 1 + sum(weights / (poles - x)) = 0.

    Poles rise strictly and weights are positive, so one root lies behind each
    pole.  It is kept as its distance from the nearer pole, which holds all
    digits when the two almost meet.
    """
    k = len(poles)
    end = np.append(poles[1:], poles[-1] + weights.sum())
    half = (end - poles) / 2
    left = 1 + (weights[:, None] / ((poles[:, None] - poles) - half)).sum(0) >= 0
    left[-1] = True
    origin = np.where(left, poles, end)
    gap = poles[:, None] - origin
    low, high = np.where(left, 0.0, -half), np.where(left, half, 0.0)
    high[-1] = 2 * half[-1]
    before = np.arange(k)[:, None] <= np.arange(k)
    first, second = poles - origin, end - origin
    x, ones = (low + high) / 2, np.ones(k)
    for _ in range(80):
        away = gap - x
        parts = weights[:, None] / away
        slopes = parts / away
        value, slope, slope_before = 1 + ones @ parts, ones @ slopes, ones @ (slopes * before)
        low, high = np.where(value < 0, x, low), np.where(value >= 0, x, high)
        done = np.abs(value) <= 8 * _EPS * (1 + ones @ np.abs(parts))
        if done.all():
            break
        # The root of a function with the two nearest poles that has this value and slope.
        one, two = first - x, second - x
        a = (one + two) * value - one * two * slope
        b = one * two * value
        c = value - one * slope_before - two * (slope - slope_before)
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = one[-1] + slope[-1] * one[-1] ** 2 / (value[-1] - one[-1] * slope[-1])
        new = x + step
        new = np.where(done, x, np.where((new > low) & (new < high), new, (low + high) / 2))
        if (new == x).all():
            break
        x = new
    return gap - x


def rank_one(values: np.ndarray, basis: np.ndarray, vector: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of a matrix plus ``weight`` times the outer product of ``vector``.

    Deflation: a direction that the vector doesn't touch keeps its eigenpair;
    of equal eigenvalues, turned so that one direction holds the vector's whole
    share, only that one changes.
    """
    z = basis.T @ vector
    size = max(values[-1], weight * float(z @ z))
    if size <= 0:
        return values, basis
    tolerance = 8 * _EPS * size
    basis = basis.copy()
    cuts = np.flatnonzero(np.diff(values) > tolerance) + 1
    if len(cuts) < len(values) - 1:
        for a, b in zip([0, *cuts], [*cuts, len(values)]):
            norm = np.linalg.norm(z[a:b])
            if b - a > 1 and norm > 0:
                mirror = z[a:b].copy()
                mirror[-1] += np.copysign(norm, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                basis[:, a:b] -= np.outer(basis[:, a:b] @ mirror, 2 * mirror)
                z[a:b] = 0
                z[b - 1] = norm  # its sign is free
                basis[:, b - 1] *= np.sign(basis[:, b - 1] @ vector) or 1
    moved = np.flatnonzero(weight * z * z > _EPS * tolerance)
    if not len(moved):
        return values, basis
    poles = values[moved]
    away = secular_roots(poles, weight * z[moved] ** 2)
    # The vector for which the computed roots are exact keeps the new directions orthogonal.
    apart = poles[:, None] - poles
    np.fill_diagonal(apart, 1)
    share = np.sqrt(np.abs(np.prod(away / apart, axis=1))) * np.sign(z[moved])
    turn = share[:, None] / away
    turn /= np.linalg.norm(turn, axis=0)
    basis[:, moved] = basis[:, moved] @ turn
    values = values.copy()
    nearest = np.argmin(np.abs(away), axis=0)
    values[moved] = poles[nearest] - away[nearest, np.arange(len(moved))]
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


class Spectrum:
    """Number, mean and eigendecomposed scatter matrix of the vectors added so far."""

    def __init__(self, size: int) -> None:
        self.n, self.mean = 0, np.zeros(size)
        self.values, self.basis = np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector."""
        self.n += 1
        away = vector - self.mean
        if self.n > 1:
            self.values, self.basis = rank_one(self.values, self.basis, away, (self.n - 1) / self.n)
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        for value, vector in zip(other.values, other.basis.T):
            if value > 0:
                self.values, self.basis = rank_one(self.values, self.basis, vector, value)
        n, away = self.n + other.n, other.mean - self.mean
        if self.n and other.n:
            self.values, self.basis = rank_one(self.values, self.basis, away, self.n * other.n / n)
        self.n, self.mean = n, self.mean + away * (other.n / n)

    def row(self, part: int) -> dict:
        """This spectrum as a row of a table."""
        return {"part": part, "n": self.n, "mean": self.mean.tolist(), "scatter": self.values.tolist(),
                "basis": self.basis.ravel().tolist()}

    @classmethod
    def of(cls, row: dict) -> Spectrum:
        """The spectrum that a row holds."""
        out = cls(len(row["mean"]))
        out.n, out.mean, out.values = int(row["n"]), np.array(row["mean"]), np.array(row["scatter"])
        out.basis = np.array(row["basis"]).reshape(len(out.mean), -1)
        return out


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    first, *others = (Spectrum.of(r) for r in rows.sort_values("part").to_dict("records"))
    for other in others:
        first.merge(other)
    return pd.DataFrame([first.row(int(rows["part"].min()) // MERGED)])


def _summed(vectors: DataFrame, column: str, size: int, measure: Callable[[np.ndarray], np.ndarray],
            kind: str = "double") -> np.ndarray:
    """Sums over all vectors of the ``measure`` of each batch, place by place."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column(column), size)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "amount": total})

    sums = tb.map_arrow(vectors.select(column), run, f"place long, amount {kind}").groupBy("place").agg(F.sum("amount"))
    return np.array([amount for _, amount in sorted(sums.collect())])


def usable(vectors: Column) -> Column:
    """Whether a vector is there, not empty, and holds finite numbers alone."""
    return F.coalesce(F.size(vectors) > 0, F.lit(False)) & F.forall(
        vectors, lambda c: F.coalesce(~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")), F.lit(False)))


def fit(vectors: DataFrame, column: str) -> Whitening | None:
    """Whitening of the vectors in ``column``, repeated ones as often as they stand there.

    Unusable vectors (see ``usable``) and those of another length than most
    take no part; None if no vector is left.  Whole numbers are summed exactly.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(column).where(usable(F.col(column)))
    sizes = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    if sizes is None:
        return None
    size, n = sizes
    whole = vectors.schema[column].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = "long" if whole else "double"
    vectors = vectors.where(F.size(column) == size).select(F.col(column).cast(f"array<{kind}>").alias(column))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(size)
        for batch in batches:
            for vector in _matrix(batch.column(column), size).astype(float):
                spectrum.add(vector)
        if spectrum.n:
            yield pa.RecordBatch.from_pylist([spectrum.row(TaskContext.get().partitionId())], schema)

    schema = pa.schema([("part", pa.int64()), ("n", pa.int64()),
                        *((c, pa.list_(pa.float64())) for c in ("mean", "scatter", "basis"))])
    folder = run_dir(spark, "whitening")
    tb.map_arrow(vectors, run, _SPECTRUM).write.parquet(f"{folder}/spectra0")
    spectra, turn = spark.read.parquet(f"{folder}/spectra0"), 0
    while spectra.count() > 1:
        turn += 1
        spectra.groupBy(F.floor(F.col("part") / MERGED)).applyInPandas(_merged, _SPECTRUM).write.parquet(
            f"{folder}/spectra{turn}")
        spectra = spark.read.parquet(f"{folder}/spectra{turn}")
    basis = np.linalg.qr(Spectrum.of(spectra.head().asDict()).basis)[0]

    total = _summed(vectors, column, size, lambda v: v.sum(0), kind)

    def projected(v: np.ndarray) -> np.ndarray:
        inside = centred(v, n, total) @ basis
        return inside.T @ inside

    variance, turned = np.linalg.eigh(_summed(vectors, column, size, projected).reshape(size, size) / n)
    variance, basis = variance[::-1], basis @ turned[:, ::-1]
    basis = basis * np.sign(basis[np.abs(basis).argmax(0), np.arange(size)])
    # A variance within the rounding error of the largest one is none.
    return Whitening(n, total, basis, np.where(variance > size * _EPS * variance[0], variance, 0.0))


def identity_error(vectors: DataFrame, column: str, model: Whitening, components: int) -> float:
    """Largest entry of the whitened vectors' covariance less the identity, components without variance left out."""
    size, kept = len(model.total), int((model.variance[:components] > 0).sum())
    if not kept:
        return 0.0

    def products(v: np.ndarray) -> np.ndarray:
        white = model.apply(v, kept)
        return white.T @ white

    covariance = _summed(vectors.where(usable(F.col(column)) & (F.size(column) == size)), column, size, products)
    return float(np.abs(covariance.reshape(kept, kept) / model.n - np.eye(kept)).max())


def whiten(rows: DataFrame, column: str, model: Whitening, components: int, into: str = "whitened") -> DataFrame:
    """Add to every row its vector's first ``components`` whitened values as an array.

    It is null where the vector is unusable or of another length than the
    fitted ones.  A column of that name is replaced; repeated rows all stay.
    """
    size = len(model.total)
    fits = usable(F.col(column)) & (F.size(column) == size)
    rows = rows.drop(into).withColumn(into, F.when(fits, F.col(column)))
    schema = StructType([*rows.drop(into).schema.fields, *StructType.fromDDL(f"{into} array<double>").fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            there = batch.column(into)
            white = model.apply(_matrix(there.drop_null(), size), components)
            ends = np.concatenate([[0], np.cumsum(np.asarray(there.is_valid()))]) * white.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(white.ravel()),
                                             mask=there.is_null())
            yield batch.set_column(batch.schema.get_field_index(into), into, lists)

    return tb.map_arrow(rows, run, schema)
