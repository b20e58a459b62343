"""Dimension reduction with distributed cross products and driver-side eigen solves.

Every method here needs only a d x d (or k x d) summary on the driver, where d
is a width fixed by the schema (catalog size, pixel count), never the row
count. Scores are then computed on the executors against a broadcast basis.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sparse_gram(entries: DataFrame, row: str, col: str, value: str) -> tuple[np.ndarray, list]:
    """A'A of a long sparse matrix (row, col, value) and the ordered column labels.

    The column labels come from a fixed, bounded domain (a catalog), so A'A is
    d x d. Entries are grouped per row (a row holds at most d entries), each
    Arrow batch of rows becomes a dense block whose cross product is summed
    inside the task, and the per-task d x d sums are tree-reduced. No list of
    column pairs is ever emitted, so a busy row costs arithmetic, not rows.
    """
    labels = sorted(r[0] for r in entries.select(col).where(F.col(col).isNotNull()).distinct().collect())
    d = len(labels)
    if d == 0:
        return np.zeros((0, 0)), labels
    bc = entries.sparkSession.sparkContext.broadcast(np.asarray(labels))
    # Both lists are filled from the same rows in the same order, so their positions line up.
    rows = entries.where(F.col(col).isNotNull()).groupBy(row).agg(
        F.collect_list(F.col(col)).alias("c"),
        F.collect_list(F.coalesce(F.col(value).cast("double"), F.lit(0.0))).alias("a"))

    def part(batches):
        sorted_labels = bc.value
        acc = np.zeros((d, d))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            sizes = pdf["c"].map(len).to_numpy()
            which = np.repeat(np.arange(len(pdf)), sizes)
            cols = np.searchsorted(sorted_labels, np.concatenate(pdf["c"].to_numpy()))
            vals = np.concatenate(pdf["a"].to_numpy()).astype(np.float64)
            block = np.zeros((len(pdf), d))
            np.add.at(block, (which, cols), vals)
            acc += block.T @ block
        yield pd.DataFrame({"g": [acc.tobytes()]})

    parts = rows.select("c", "a").mapInPandas(part, "g binary")
    total = parts.rdd.map(lambda r: np.frombuffer(r[0], dtype=np.float64)).treeReduce(lambda a, b: a + b, depth=2)
    bc.unpersist()
    return np.asarray(total).reshape(d, d), labels


def orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry is positive."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def top_eigen(m: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """k largest eigenvalues (descending) and oriented unit eigenvectors of a symmetric matrix."""
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(vals)[::-1][:k]
    return vals[order], orient(vecs[:, order])


def sparse_scores(entries: DataFrame, row: str, col: str, value: str, labels: Sequence, basis: np.ndarray) -> DataFrame:
    """(row, coords) = the sparse rows times a d x k basis; the basis joins as a small table."""
    spark = entries.sparkSession
    k = basis.shape[1]
    btab = spark.createDataFrame(
        [(lab, [float(x) for x in basis[i]]) for i, lab in enumerate(labels)],
        T.StructType([T.StructField("_c", entries.schema[col].dataType), T.StructField("_v", T.ArrayType(T.DoubleType()))]),
    )
    j = entries.select(F.col(row).alias(row), F.col(col).alias("_c"), F.col(value).cast("double").alias("_a")).join(btab, "_c")
    sums = j.groupBy(row).agg(*[F.sum(F.col("_a") * F.col("_v")[i]).alias(f"_s{i}") for i in range(k)])
    return sums.select(row, F.array(*[F.col(f"_s{i}") for i in range(k)]).alias("coords"))


def dense_gram(df: DataFrame, vec: str, center: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """X'X, column sums and n of an array<double> column.

    Each task folds its Arrow batches into one d x d partial and emits it as d
    keyed rows; the partials are then summed per matrix row by a grouped
    aggregate, so the reduction is spread over d keys and the driver receives
    one d x d matrix (d is the vector width, fixed by the schema).
    """
    d = len(df.select(vec).first()[0])

    def part(batches):
        g = np.zeros((d, d))
        s = np.zeros(d)
        n = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[vec].to_numpy()).astype(float)
            if center is not None:
                x = x - center
            g += x.T @ x
            s += x.sum(axis=0)
            n += len(pdf)
        if n == 0:
            return
        count = np.zeros(d)
        count[0] = n
        keys = list(range(d)) + [-1, -2]
        rows = [g[i] for i in range(d)] + [s, count]
        yield pd.DataFrame({"i": keys, "v": [r.tobytes() for r in rows]})

    by_key = _sum_rows(df.select(vec).mapInPandas(part, "i int, v binary"))
    g = np.stack([by_key[i] for i in range(d)])
    return g, by_key[-1], int(round(by_key[-2][0]))


def project(df: DataFrame, vec: str, basis: np.ndarray, out: str, center: np.ndarray | None = None) -> DataFrame:
    """(x - center) times a d x k basis for every row, in Arrow batches against a broadcast basis."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((basis, center))
    fields = [f for f in df.schema.fields if f.name != vec]
    schema = T.StructType(fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])

    def part(batches):
        b, c = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[vec].to_numpy()).astype(float)
            if c is not None:
                x = x - c
            res = pdf.drop(columns=[vec])
            res[out] = list(x @ b)
            yield res

    return df.mapInPandas(part, schema)


def _sum_rows(parts: DataFrame) -> dict[int, np.ndarray]:
    """Sum of the tasks' partial rows ``v`` (raw doubles) per matrix row ``i``, two at a time: no task holds a list of partials."""
    return dict(parts.rdd.map(lambda r: (r["i"], np.frombuffer(r["v"]))).reduceByKey(lambda a, b: a + b).collect())


def column_sums(df: DataFrame, vec: str) -> tuple[np.ndarray, int]:
    """Element-wise sum of an array column and the row count (one partial per task)."""
    def part(batches):
        s, n = None, 0
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf[vec].to_numpy()).astype(float)
                s = x.sum(axis=0) if s is None else s + x.sum(axis=0)
                n += len(pdf)
        if s is not None:
            yield pd.DataFrame({"i": [0, 1], "v": [s.tobytes(), np.float64([n]).tobytes()]})

    got = _sum_rows(df.select(vec).mapInPandas(part, "i int, v binary"))
    return got[0], int(round(got[1][0]))


def gram_times(df: DataFrame, vec: str, basis: np.ndarray, center: np.ndarray | None = None) -> np.ndarray:
    """X'(X V) for the (optionally centred) rows, summed per matrix row across tasks."""
    spark = df.sparkSession
    d, k = basis.shape
    bc = spark.sparkContext.broadcast((basis, center))

    def part(batches):
        v, c = bc.value
        acc = np.zeros((d, k))
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[vec].to_numpy()).astype(float)
            if c is not None:
                x = x - c
            acc += x.T @ (x @ v)
            seen = True
        if seen:
            yield pd.DataFrame({"i": np.arange(d), "v": [row.tobytes() for row in acc]})

    got = _sum_rows(df.select(vec).mapInPandas(part, "i int, v binary"))
    bc.unpersist()
    return np.stack([got.get(i, np.zeros(k)) for i in range(d)])


def top_eigen_implicit(df: DataFrame, vec: str, k: int, center: np.ndarray | None = None, divisor: float = 1.0,
                       oversample: int = 10, max_iter: int = 60, tol: float = 1e-10, seed: int = 12345):
    """Top-k eigenpairs of (X - c)'(X - c) / divisor by randomized subspace iteration (Halko et al. 2011).

    The matrix is never formed: each iteration is one distributed product
    X'(X V) with a d x (k + oversample) block V, re-orthonormalized on the
    driver, followed by a Rayleigh-Ritz step. Memory on the driver is d x k.
    The rows are kept in one partition per core, since every partition sends a
    d x (k + oversample) sum in every iteration, however few rows it has.
    """
    df = df.select(vec).repartition(max(1, df.sparkSession.sparkContext.defaultParallelism)).cache()
    d = len(df.select(vec).first()[0])
    m = min(d, k + oversample)
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((d, m)))
    prev = None
    for _ in range(max_iter):
        z = gram_times(df, vec, q, center) / divisor
        small = q.T @ z
        vals, vecs = np.linalg.eigh((small + small.T) / 2.0)
        order = np.argsort(vals)[::-1]
        vals = vals[order][:k]
        if prev is not None and np.all(np.abs(vals - prev) <= tol * max(abs(vals[0]), 1e-300)):
            break
        prev = vals
        q, _ = np.linalg.qr(z)
    z = gram_times(df, vec, q, center) / divisor
    df.unpersist()
    small = q.T @ z
    vals, vecs = np.linalg.eigh((small + small.T) / 2.0)
    order = np.argsort(vals)[::-1][:k]
    return vals[order], orient(q @ vecs[:, order])
