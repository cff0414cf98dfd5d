"""Whitening of embeddings along their principal components.

The covariance matrix is split by spectral divide and conquer. The polar factor of the matrix less a shift has
the eigenvalue 1 where the matrix lies above the shift and -1 below it, which gives the projectors on the two
invariant subspaces. Each part is split again, until every subspace holds one component. Polar factors come from
the dynamically weighted Halley iteration in its QR form, which needs no inverse. Only matrices of the
vectors' dimension are held in one place; sums, products and the whitening run over all rows in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import stored

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without an eigenvalue of zero."""
    n = len(a)
    x, eye = a / np.linalg.norm(a), np.eye(n)
    low = _EPS  # no singular value lies below; seven steps bring all of them to 1 even then
    while 1 - low > 4 * _EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, eye]))
        x = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * (q[:n] @ q[n:].T)
        x = (x + x.T) / 2
        low = min(low * (wa + wb * low**2) / (1 + wc * low**2), 1)
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces of ``a``, the one of larger eigenvalues first; None if all eigenvalues
    are equal as far as doubles of size ``scale`` can tell."""
    n, eye, diagonal = len(a), np.eye(len(a)), np.diag(a)
    radius = np.linalg.norm(a - eye * diagonal.mean())
    if radius <= n * _EPS * scale:
        return None
    # The median halves the work; the others serve where it is an eigenvalue itself.
    for shift in [np.median(diagonal), *(diagonal.mean() + radius * np.array([0, 0.013, -0.017, 0.11, -0.13, 0.37, -0.41]))]:
        above = (eye + polar_factor(a - eye * shift)) / 2
        rank = round(np.trace(above))
        if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e-8:
            basis = np.random.default_rng(0).standard_normal((n, n))
            for _ in range(2):
                inside = above @ basis
                basis, _ = np.linalg.qr(np.hstack([inside[:, :rank], basis[:, rank:] - inside[:, rank:]]))
            return basis[:, :rank], basis[:, rank:]
    return None


def principal_components(covariance: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Subspaces below the ``most`` largest aren't split. Equal eigenvalues get any basis of their subspace."""
    most = len(covariance) if most is None else most
    scale, values = float(np.linalg.norm(covariance)), []
    vectors: list[np.ndarray] = []
    parts = [np.eye(len(covariance))] if len(covariance) else []
    while parts and len(values) < most:
        basis = parts.pop()
        own = basis.T @ covariance @ basis
        halves = _split((own + own.T) / 2, scale) if len(own) > 1 else None
        if halves:
            parts += [basis @ halves[1], basis @ halves[0]]
            continue
        for v in basis.T:
            values.append(float(v @ covariance @ v))
            vectors.append(v)
    order = np.argsort(values)[::-1][:most]
    return np.array(values)[order], np.array(vectors).T[:, order] if vectors else np.empty((len(covariance), 0))


@dataclass
class Whitening:
    """What :func:`fit_whitening` learned: the number of different vectors and their sums, the share of the variance that
    each component explains, the matrix that whitens, and the largest error of the whitened covariance."""

    n: int
    sums: list[int]
    explained: list[float]
    matrix: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - np.array([s / self.n for s in self.sums])


def _added_up(rows: DataFrame, part, kind: str) -> list:
    """Element-wise sums of what ``part`` makes of the vectors of each batch."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(np.stack(batch["x"].to_list()))
        if np.ndim(total):
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = rows.select("x").mapInPandas(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return [r["value"] for r in sums.orderBy("place").collect()]


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learns from each different vector once; null vectors and those of another length than the most frequent one
    (the longer of two) take no part. None if fewer than two different vectors are left.

    ``vectors`` has a column ``vector`` of longs. Components without variance are left out, so there may be fewer than asked for.
    """
    known = vectors.select(F.col("vector").alias("x")).where("x is not null and size(x) > 0").distinct()
    known = stored(known, "different-vectors")
    common = known.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None or common["count"] < 2:
        return None
    rows, n, width = known.where(F.size("x") == common["width"]), common["count"], common["width"]
    # Halves of 32 bits can't overflow while a batch is added up.
    halves = _added_up(rows, lambda x: np.concatenate([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]), "bigint")
    sums = [(high << 32) + low for high, low in zip(halves[:width], halves[width:], strict=True)]
    model = Whitening(n, sums, [], np.eye(width), 0.0)

    def products(matrix: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = model.centred(x) @ matrix
            return c.T @ c

        return np.array(_added_up(rows, part, "double")).reshape(matrix.shape[1], -1) / n

    covariance = products(model.matrix)
    values, directions = principal_components(covariance, components)
    real = values > width * _EPS * np.trace(covariance)
    values, directions = values[real], directions[:, real]
    matrix = directions / np.sqrt(values)
    error = np.abs(products(matrix) - np.eye(len(values))).max(initial=0.0) if len(values) else 0.0
    return Whitening(n, sums, (values / np.trace(covariance)).tolist(), matrix, float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, one double per component, and ``deviation``, the sum of the squares of n * x - sum over all
    dimensions. Both are null where the vector is null or of another length, and the deviation where it exceeds a long.
    Columns of these names are replaced."""
    width = len(model.sums)
    wrapped = np.array([s & (1 << 64) - 1 for s in model.sums], dtype=np.uint64).view(np.int64)

    def apply(column: pd.Series) -> pd.DataFrame:
        fits = np.array([v is not None and len(v) == width for v in column], dtype=bool)
        out = pd.DataFrame({"whitened": pd.Series([None] * len(column), dtype=object), "deviation": pd.Series([pd.NA] * len(column), dtype="Int64")})
        if fits.any():
            x = np.stack(column[fits].to_list())
            c = model.centred(x)
            # Where the result fits into a long, so do the parts, and overflows on the way cancel out.
            exact = ((x * np.int64(model.n) - wrapped) ** 2).sum(axis=1)
            small = ((c * model.n) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            out.loc[fits, "whitened"] = pd.Series(list(c @ model.matrix), index=out.index[fits])
            out.loc[fits, "deviation"] = pd.array(np.where(small, exact, 0), dtype="Int64")
            out.loc[np.flatnonzero(fits)[~small], "deviation"] = pd.NA
        return out

    new = F.pandas_udf(apply, "whitened array<double>, deviation bigint")(F.col("vector"))
    return vectors.withColumn("__new", new).withColumns({"whitened": F.col("__new.whitened"), "deviation": F.col("__new.deviation")}).drop("__new")
