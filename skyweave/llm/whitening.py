"""Whitening of embeddings by their principal components.

Every task keeps a running eigendecomposition of the scatter of the vectors it has
seen. New vectors change it through centred rank-one updates: the new eigenvalues are
the roots of a secular equation, after deflation of directions that don't change.
Spectra of tasks are combined by the same updates, level by level. One distributed
pass in the found basis then removes what rounding left (Rayleigh-Ritz), so components
are as good as double precision allows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.llm.store import materialize

#: Vectors that one triangular factor stands for, and spectra combined in one task.
BLOCK, FAN_IN = 16384, 16
_ROWS = "dim int, n long, sums array<long>, values array<double>, basis array<double>"
_SCHEMA = pa.schema([("dim", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())),
                     ("values", pa.list_(pa.float64())), ("basis", pa.list_(pa.float64()))])


def rank_one_update(values: np.ndarray, basis: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of ``basis diag(values) basis' + u u'``."""
    z = basis.T @ u
    rho = float(z @ z)
    if rho == 0:
        return values, basis
    z = z / np.sqrt(rho)
    tol = 8 * np.finfo(float).eps * max(abs(values[-1]), abs(values[0]), rho)
    live = np.flatnonzero(rho * abs(z) > tol)
    if (np.diff(values[live]) <= tol).any():  # of equal eigenvalues only one direction changes
        basis, kept = basis.copy(), []
        for j in live:
            if kept and values[j] - values[i := kept[-1]] <= tol:
                r = np.hypot(z[i], z[j])
                c, s = z[j] / r, z[i] / r
                basis[:, [i, j]] = basis[:, [i, j]] @ np.array([[c, s], [-s, c]])
                z[i], z[j] = 0, r
                kept.pop()
            kept.append(j)
        live = np.array(kept)
    if not len(live):
        return values, basis
    d, w, k = values[live], z[live], len(live)
    upper = np.append(d[1:], d[-1] + rho)
    # root i lies between d[i] and upper[i]; it is measured from the nearer pole, without cancellation
    middle = (d + upper) / 2
    near_low = 1 + rho * (w**2 / (d - middle[:, None])).sum(1) >= 0
    near_low[-1] = True
    gaps = d - np.where(near_low, d, upper)[:, None]
    low = np.where(near_low, 0, (d - upper) / 2)
    high = np.where(near_low, np.append((upper - d)[:-1] / 2, rho), 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(64):
            mu = (low + high) / 2
            below = 1 + rho * (w**2 / (gaps - mu[:, None])).sum(1) < 0
            low, high = np.where(below, mu, low), np.where(below, high, mu)
        # the update whose exact roots these are: its eigenvectors are orthogonal however close the roots
        away = mu[:, None] - gaps  # root i minus pole j
        tiny = np.finfo(float).tiny
        away[abs(away) < tiny] = tiny
        i, j = np.indices((k, k))
        poles = np.where(i < j, d[:, None] - d, upper[:, None] - d)
        poles[-1] = rho
        w = np.copysign(np.sqrt(abs(np.prod(away / poles, axis=0))), w)
    turned = w[:, None] / -away.T
    turned /= np.linalg.norm(turned, axis=0)
    basis, values = basis.copy(), values.copy()
    basis[:, live] = basis[:, live] @ turned
    values[live] = np.where(near_low, d, upper) + mu
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Count and exact sums of some vectors, with the eigendecomposition of their scatter about the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Spectrum:
        return cls(0, np.zeros(dim, np.int64), np.zeros(dim), np.eye(dim))

    def _take(self, n: int, sums: np.ndarray, directions: Iterable[np.ndarray]) -> None:
        if self.n and n:
            apart = sums / n - self.sums / self.n
            directions = [*directions, np.sqrt(self.n * n / (self.n + n)) * apart]
        for u in directions:
            self.values, self.basis = rank_one_update(self.values, self.basis, u)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, x: np.ndarray) -> None:
        """Take in the rows of ``x``. Rows of a block's triangular factor R have the block's scatter R'R."""
        for at in range(0, len(x), BLOCK):
            block = x[at : at + BLOCK]
            sums = block.sum(0)
            self._take(len(block), sums, np.linalg.qr(block - sums / len(block), mode="r"))

    def merge(self, other: Spectrum) -> None:
        self._take(other.n, other.sums, (np.sqrt(np.clip(other.values, 0, None)) * other.basis).T)


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length in a list column."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for dim in np.unique(sizes):
        at = np.flatnonzero(sizes == dim)
        part = column if len(at) == len(sizes) else column.take(pa.array(at))
        yield at, part.flatten().to_numpy(zero_copy_only=False).reshape(len(at), dim)


def _fold(rows: DataFrame) -> dict[int, Spectrum]:
    """The spectrum of each vector length, combined from those of tasks level by level."""
    def combine(batches):
        found: dict[int, Spectrum] = {}
        for b in batches:
            for r in b.to_pylist():
                s = _spectrum(r)
                if r["dim"] in found:
                    found[r["dim"]].merge(s)
                else:
                    found[r["dim"]] = s
        yield from _rows(found)

    while True:
        rows = materialize(rows, "spectra")
        n = rows.count()
        if n <= FAN_IN:
            return {r["dim"]: _spectrum(r) for r in _collected(rows.coalesce(1).mapInArrow(combine, _ROWS))}
        rows = rows.repartition(-(-n // FAN_IN)).mapInArrow(combine, _ROWS)


def _collected(rows: DataFrame) -> list[dict]:
    return [r.asDict() for r in rows.collect()]


def _spectrum(r: dict) -> Spectrum:
    return Spectrum(r["n"], np.array(r["sums"], np.int64), np.array(r["values"], float),
                    np.array(r["basis"], float).reshape(r["dim"], r["dim"]))


def _rows(found: dict[int, Spectrum]) -> Iterator[pa.RecordBatch]:
    for dim, s in found.items():
        yield pa.RecordBatch.from_pylist([{"dim": dim, "n": s.n, "sums": s.sums.tolist(), "values": s.values.tolist(),
                                           "basis": s.basis.ravel().tolist()}], schema=_SCHEMA)


def _spectra(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, Spectrum] = {}
    for b in batches:
        for _, x in _matrices(b["x"]):
            found.setdefault(x.shape[1], Spectrum.empty(x.shape[1])).add(x)
    yield from _rows(found)


def _second_moments(fit: DataFrame, project: dict[int, Callable]) -> dict[int, np.ndarray]:
    """Mean outer product of the projected vectors of each length, summed over all tasks by Spark."""
    def run(batches):
        found: dict[int, np.ndarray] = {}
        for b in batches:
            for _, x in _matrices(b["x"]):
                y = project[x.shape[1]](x)
                found[x.shape[1]] = found.get(x.shape[1], 0) + y.T @ y
        for dim, m in found.items():
            cells = np.arange(m.size)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(m.size, dim, np.int32)), pa.array(cells), pa.array(m.ravel())],
                                             names=["dim", "cell", "total"])

    cells = (fit.mapInArrow(run, "dim int, cell long, total double").groupBy("dim", "cell")
             .agg(F.sum("total").alias("total")).collect())
    found: dict[int, dict[int, float]] = {}
    for r in cells:
        found.setdefault(r["dim"], {})[r["cell"]] = r["total"]
    return {dim: np.array([c[i] for i in range(len(c))]).reshape(int(len(c) ** 0.5), -1) for dim, c in found.items()}


@dataclass(frozen=True)
class Whitener:
    """Components of the vectors of one length, in falling order of their eigenvalue.

    ``n`` and ``sums`` describe the fitted vectors; ``explained`` are the components'
    shares of the whole variance. ``error`` is the largest entry of the whitened
    vectors' covariance minus the identity. A component without variance has no
    whitened values.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    error: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """A column per component; NaN for those without variance."""
        scale = np.where(self.values > 0, self.values, np.nan)
        return (x - self.sums / self.n) @ self.components / np.sqrt(scale)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times n squared, exact; None where it needs over 64 bits."""
        most = self.n * int(abs(x).max(initial=0)) + int(abs(self.sums).max(initial=0))
        if most**2 * x.shape[1] < 2**63:
            return ((self.n * x - self.sums) ** 2).sum(1).tolist()
        exact = ((self.n * x.astype(object) - self.sums.astype(object)) ** 2).sum(1)
        return [int(v) if v < 2**63 else None for v in exact]


def fit_whitening(vectors: DataFrame, k: int | None = None) -> dict[int, Whitener]:
    """A :class:`Whitener` with up to ``k`` components for each length of vector in column ``x``.

    ``x`` is a list of integers without nulls. Repeated vectors count once, so copies
    don't pull the components to themselves. An empty table gives no whitener.
    """
    fit = materialize(vectors.select("x").distinct(), "fit-vectors")
    spectra = _fold(fit.mapInArrow(_spectra, _ROWS))
    inner = _second_moments(fit, {dim: (lambda x, s=s: (x - s.sums / s.n) @ s.basis) for dim, s in spectra.items()})
    found = {}
    for dim, s in spectra.items():
        e, turn = np.linalg.eigh(inner[dim] / s.n)
        e, components = e[::-1], (s.basis @ turn)[:, ::-1]
        e = np.where(e > dim * np.finfo(float).eps * max(e[0], 0), e, 0)
        share = e / e.sum() if e[0] > 0 else e
        found[dim] = Whitener(s.n, s.sums, components[:, :k], e[:k], share[:k], 0.0)
    white = _second_moments(fit, {dim: w.whiten for dim, w in found.items()})
    for dim, w in found.items():
        off = np.abs(white[dim] / w.n - np.eye(len(w.values)))[np.ix_(w.values > 0, w.values > 0)]
        found[dim] = Whitener(w.n, w.sums, w.components, w.values, w.explained, float(off.max(initial=0)))
    return found


def whiten(vectors: DataFrame, fitted: dict[int, Whitener]) -> DataFrame:
    """Add ``whitened`` (a value per component, null without variance) and ``deviation`` to rows with ``x``.

    Other columns stay; columns named like the two results are replaced.
    """
    def run(batches):
        for b in batches:
            white, deviation = [None] * b.num_rows, [None] * b.num_rows
            for at, x in _matrices(b["x"]):
                w = fitted[x.shape[1]]
                for i, values, far in zip(at, w.whiten(x), w.deviation(x), strict=True):
                    white[i], deviation[i] = [None if v != v else v for v in values.tolist()], far
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(white, pa.list_(pa.float64())), pa.array(deviation, pa.int64())],
                names=[*b.schema.names, "whitened", "deviation"])

    vectors = vectors.drop("whitened", "deviation")
    schema = (vectors.withColumn("whitened", F.lit(None).cast("array<double>"))
              .withColumn("deviation", F.lit(None).cast("long")).schema)
    return vectors.mapInArrow(run, schema)


def integer_vectors(vectors: DataFrame, scale: int = 256, vector: str = "embedding") -> DataFrame:
    """Rows with ``x``, the components as ``floor(scale * c)``; rows without a vector, or with a
    null or non-finite component or none at all, are left out."""
    c = F.col(vector).cast("array<double>")
    finite = F.forall(c, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return (vectors.filter(F.col(vector).isNotNull() & (F.size(c) > 0) & finite)
            .withColumn("x", F.transform(c, lambda e: F.floor(e * scale))))


def whitened_embeddings(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Every embedding on its first ``k`` principal components, scaled to unit variance.

    One row per embedding and component, numbered from 1. ``explained`` is the
    component's share of the variance, ``identity_error`` how far the whitened
    covariance is from the identity.
    """
    rows = integer_vectors(spark.read.parquet(f"{root}/embeddings.parquet")).select("vec_id", "x")
    fitted = fit_whitening(rows, k)
    facts = [(dim, i + 1, w.n, float(w.explained[i]), w.error) for dim, w in fitted.items() for i in range(len(w.values))]
    facts = spark.createDataFrame(facts, "dim int, component int, n long, explained double, identity_error double")
    each = whiten(rows, fitted).select("vec_id", "deviation", F.size("x").alias("dim"), F.posexplode("whitened"))
    return (each.withColumn("component", F.col("pos") + 1).join(F.broadcast(facts), ["dim", "component"])
            .select("vec_id", "component", "n", "deviation", F.col("col").alias("whitened"), "explained", "identity_error"))
