"""Least squares from a distributed cross-product matrix.

One aggregate over the rows yields Z'Z for Z = [1, inputs..., target]; that
(p+2) x (p+2) summary is all the driver needs for coefficients, their
covariance, R-squared and the auxiliary fits of variance inflation and
partial regression. Per-row quantities (fitted value, leverage, studentized
residuals) are then plain column expressions with the fitted constants as
literals, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.ml.reduce import dense_gram


def cross_products(df: DataFrame, cols: Sequence[Column]) -> tuple[np.ndarray, int]:
    """Z'Z with a leading column of ones, and the row count, in one pass."""
    z = [F.lit(1.0)] + [c.cast("double") for c in cols]
    aggs = []
    for i in range(len(z)):
        for j in range(i, len(z)):
            aggs.append(F.sum(z[i] * z[j]))
    row = df.agg(*aggs).first()
    m = np.zeros((len(z), len(z)))
    k = 0
    for i in range(len(z)):
        for j in range(i, len(z)):
            v = row[k]
            m[i, j] = m[j, i] = 0.0 if v is None else float(v)
            k += 1
    return m, int(round(m[0, 0]))


@dataclass
class LinearFit:
    beta: np.ndarray  # intercept first
    xtx_inv: np.ndarray
    sse: float
    sst: float
    n: int

    @property
    def p(self) -> int:
        return len(self.beta)

    @property
    def r2(self) -> float:
        return 1.0 - self.sse / self.sst if self.sst > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / (self.n - self.p)

    @property
    def s2(self) -> float:
        return self.sse / (self.n - self.p)


def fit_from_gram(g: np.ndarray, x_idx: Sequence[int], y_idx: int, n: int) -> LinearFit:
    """Least squares of column ``y_idx`` on the intercept and ``x_idx`` of a Gram matrix."""
    idx = [0] + list(x_idx)
    xtx = g[np.ix_(idx, idx)]
    xty = g[idx, y_idx]
    xtx_inv = np.linalg.pinv(xtx)
    beta = xtx_inv @ xty
    yty = g[y_idx, y_idx]
    sse = max(float(yty - beta @ xty), 0.0)
    ybar = g[0, y_idx] / n
    sst = float(yty - n * ybar * ybar)
    return LinearFit(beta, xtx_inv, sse, sst, n)


def fit_overlapping(df: DataFrame, x: str, y: str, width: int) -> np.ndarray:
    """Least squares of ``y`` on an intercept and an array column of ``width`` inputs that may depend on each other.

    The rows' summed cross-products are scaled to unit diagonal and solved in
    their eigenvectors; directions without variance get no weight, which
    leaves the fitted values of the rows unchanged. Returns the intercept and
    the weights, all 0 without rows.
    """
    g = np.zeros((width + 2, width + 2))
    if df.take(1):
        g = dense_gram(df.select(F.concat(F.array(F.lit(1.0)), F.col(x), F.array(F.col(y))).alias("z")), "z")[0]
    size = np.sqrt(np.where(np.diag(g) > 0, np.diag(g), 1.0))
    scaled = g / np.outer(size, size)
    values, vectors = np.linalg.eigh(scaled[:-1, :-1])
    sound = values > 1e-10 * max(values.max(), 1e-300)
    beta = vectors[:, sound] @ ((vectors[:, sound].T @ scaled[:-1, -1]) / values[sound])
    return beta * size[-1] / size[:-1]


def linear(beta: Sequence[float], xs: Sequence[Column]) -> Column:
    """beta0 + sum beta_i x_i as a column."""
    out = F.lit(float(beta[0]))
    for b, x in zip(beta[1:], xs):
        out = out + F.lit(float(b)) * x
    return out


def quadratic_form(m: np.ndarray, xs: Sequence[Column]) -> Column:
    """[1, x]' M [1, x] as a column (the leverage when M = (X'X)^-1)."""
    z = [F.lit(1.0)] + list(xs)
    out = F.lit(0.0)
    for i in range(len(z)):
        for j in range(len(z)):
            if m[i, j] != 0.0:
                out = out + F.lit(float(m[i, j])) * z[i] * z[j]
    return out


def matrix_rank(g: np.ndarray) -> int:
    """Numerical rank of a cross-product matrix after scaling to unit diagonal."""
    d = np.sqrt(np.clip(np.diag(g), 1e-300, None))
    return int(np.linalg.matrix_rank(g / np.outer(d, d), tol=1e-9))
