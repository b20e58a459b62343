"""Support vector machines with a degree-2 polynomial kernel, binary and multiclass.

MLlib's ``LinearSVC`` has no kernels, so the kernel (x.y + 1)^2 is applied
as its explicit feature map phi(x) = [1, sqrt2 x_i, x_i^2, sqrt2 x_i x_j (i < j)]:
phi(x).phi(y) equals the kernel exactly. The primal problem
1/2 |w|^2 + C sum(hinge) is LinearSVC's (1/n) sum(hinge) + lambda/2 |w|^2 with
lambda = 1 / (C n), no standardization and no separate intercept (the
constant feature carries it). A nominal input enters as one 0/1 indicator per
level; products of two levels of one input are always 0 and left out of the
map, which keeps the kernel exact. Each fit is a distributed MLlib job; only the
weight vectors (d(d+3)/2 + 1 numbers per model) reach the driver.

The binary fits of a multiclass model are independent, so they are
submitted from a few driver threads and run side by side (as MLlib's
cross-validation does with its ``parallelism``). Multiclass models score
every pairwise or one-vs-rest model in one projection: margins are plain column expressions over the feature map, so
scoring stays in whole-stage code generation with no per-model pass over
the data.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.features import category_levels, column_stats, zscore


def feature_map(xs: Sequence[Column], inputs: Sequence[str] | None = None) -> list[Column]:
    """Explicit degree-2 polynomial kernel map of the given (standardized) inputs.

    ``inputs`` names the input behind each column; columns of the same input
    are indicators of its levels, of which one at most is set.
    """
    r2 = math.sqrt(2.0)
    of = list(inputs) if inputs else list(range(len(xs)))
    terms = [F.lit(1.0)]
    terms += [F.lit(r2) * x for x in xs]
    terms += [x * x for x in xs]
    terms += [F.lit(r2) * xs[i] * xs[j] for i in range(len(xs)) for j in range(i + 1, len(xs)) if of[i] != of[j]]
    return terms


def margin(weights: np.ndarray, phi: Sequence[Column]) -> Column:
    """w . phi(x) as a column.

    The products are added up over an array: hundreds of nested additions would overflow the stack that plans them.
    """
    products = [F.lit(float(w)) * t for w, t in zip(weights, phi) if w != 0.0]
    return F.aggregate(F.array(F.lit(0.0), *products), F.lit(0.0), lambda total, x: total + x)


@dataclass
class Prepared:
    """Coding learned on training rows: means and sample deviations of the numeric inputs, levels of the nominal ones."""

    inputs: list[str]
    means: list[float]
    sds: list[float]
    levels: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, inputs: Sequence[str], nominal: Sequence[str] = ()) -> "Prepared":
        st = column_stats(df, inputs)
        return cls(list(inputs), [st[c]["mean"] or 0.0 for c in inputs], [st[c]["sd"] or 0.0 for c in inputs],
                   category_levels(df, nominal))

    def complete(self, df: DataFrame) -> DataFrame:
        """Rows with every input present."""
        cond = F.lit(True)
        for c in [*self.inputs, *self.levels]:
            cond = cond & F.col(c).isNotNull()
        return df.where(cond)

    def phi(self) -> list[Column]:
        coded = [(c, zscore(F.col(c), m, s)) for c, m, s in zip(self.inputs, self.means, self.sds)]
        coded += [(c, F.when(F.col(c) == v, 1.0).otherwise(0.0)) for c, levels in self.levels.items() for v in levels]
        return feature_map([x for _, x in coded], [c for c, _ in coded])


def _concurrently(fn, items, parallelism: int) -> list:
    """``fn`` over ``items`` from a few driver threads, so small Spark fit jobs share the cluster."""
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


def fit_weights(df: DataFrame, phi: Sequence[Column], positive: Column, c: float = 1.0, max_iter: int = 25,
                tol: float = 1e-6) -> np.ndarray:
    """Weights of one kernel SVM separating rows where ``positive`` holds from the rest."""
    names = [f"_phi{i}" for i in range(len(phi))]
    data = df.select(*[t.alias(n) for t, n in zip(phi, names)], positive.cast("double").alias("_y"))
    data = VectorAssembler(inputCols=names, outputCol="_features").transform(data).select("_features", "_y").cache()
    n = data.count()
    if n == 0:
        data.unpersist()
        return np.zeros(len(phi))
    model = LinearSVC(featuresCol="_features", labelCol="_y", maxIter=max_iter, tol=tol, regParam=1.0 / (c * n),
                      standardization=False, fitIntercept=False).fit(data)
    data.unpersist()
    return np.asarray(model.coefficients.toArray(), dtype=float)


@dataclass
class PairwiseSVM:
    """One kernel SVM per pair of class levels (i < j in level order); positive means level i."""

    prep: Prepared
    target: str
    levels: list[str]
    weights: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @property
    def pairs(self) -> list[tuple[int, int]]:
        n = len(self.levels)
        return [(i, j) for i in range(n) for j in range(i + 1, n)]

    @classmethod
    def fit(cls, df: DataFrame, inputs: Sequence[str], target: str, c: float = 1.0, max_iter: int = 25,
            parallelism: int = 4, nominal: Sequence[str] = ()) -> "PairwiseSVM":
        rows = df.where(F.col(target).isNotNull())
        prep = Prepared.fit(rows, inputs, nominal)
        rows = prep.complete(rows).cache()
        levels = sorted(r[0] for r in rows.select(target).distinct().collect())
        model = cls(prep, target, levels)
        phi = prep.phi()

        def one(pair):
            i, j = pair
            two = rows.where(F.col(target).isin(levels[i], levels[j]))
            return pair, fit_weights(two, phi, F.col(target) == levels[i], c, max_iter)

        model.weights.update(_concurrently(one, model.pairs, parallelism))
        rows.unpersist()
        return model

    def margins(self) -> Column:
        phi = self.prep.phi()
        return F.array(*[margin(self.weights[p], phi) for p in self.pairs])

    def _pair_index(self, i: Column, j: Column) -> Column:
        n = len(self.levels)
        return i * (F.lit(2 * n) - i - F.lit(1)) / F.lit(2) + (j - i - F.lit(1))

    def vote(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """(keep..., predicted, votes): votes per level in level order; most votes wins, ties to the first."""
        n = len(self.levels)
        m = self.prep.complete(df).select(*keep, self.margins().alias("_m"))
        counts = []
        for k in range(n):
            terms = [F.when(F.col("_m")[q] >= 0, 1).otherwise(0) if i == k else F.when(F.col("_m")[q] < 0, 1).otherwise(0)
                     for q, (i, j) in enumerate(self.pairs) if k in (i, j)]
            counts.append(sum(terms[1:], terms[0]) if terms else F.lit(0))
        votes = F.array(*[x.cast("int") for x in counts])
        best = F.array_position(votes, F.array_max(votes)) - 1
        lv = F.array(*[F.lit(x) for x in self.levels])
        return m.select(*keep, F.element_at(lv, (best + 1).cast("int")).alias("predicted"), votes.alias("votes"))

    def walk_dag(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """(keep..., predicted, path): start at (1, n); the winner of (i, j) moves to (i, j-1) or (i+1, j)."""
        n = len(self.levels)
        m = self.prep.complete(df).select(*keep, self.margins().alias("_m"))
        start = F.struct(F.lit(0).alias("i"), F.lit(n - 1).alias("j"), F.lit("").alias("path"))

        def step(state, _):
            i, j = state["i"], state["j"]
            q = self._pair_index(i, j).cast("int")
            i_wins = F.element_at(F.col("_m"), q + 1) >= 0
            label = F.concat((i + 1).cast("string"), F.lit("-"), (j + 1).cast("string"))
            path = F.when(state["path"] == "", label).otherwise(F.concat(state["path"], F.lit(","), label))
            return F.struct(
                F.when(i_wins, i).otherwise(i + 1).alias("i"), F.when(i_wins, j - 1).otherwise(j).alias("j"), path.alias("path")
            )

        walked = F.aggregate(F.sequence(F.lit(1), F.lit(max(n - 1, 1))), start, step) if n > 1 else start
        lv = F.array(*[F.lit(x) for x in self.levels])
        return m.select(*keep, walked.alias("_w")).select(
            *keep, F.element_at(lv, F.col("_w.i") + 1).alias("predicted"), F.col("_w.path").alias("path")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a small table: preparation, levels and one weight row per pair."""
        meta = json.dumps({"inputs": self.prep.inputs, "means": self.prep.means, "sds": self.prep.sds,
                           "nominal": self.prep.levels, "target": self.target, "levels": self.levels})
        rows = [(meta, i, j, [float(w) for w in self.weights[(i, j)]]) for i, j in self.pairs]
        spark.createDataFrame(rows, "meta string, i int, j int, weights array<double>").coalesce(1).write.mode(
            "overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PairwiseSVM":
        rows = spark.read.parquet(path).collect()
        meta = json.loads(rows[0]["meta"])
        prep = Prepared(meta["inputs"], meta["means"], meta["sds"], meta.get("nominal", {}))
        model = cls(prep, meta["target"], meta["levels"])
        for r in rows:
            model.weights[(r["i"], r["j"])] = np.asarray(r["weights"], dtype=float)
        return model


@dataclass
class OneVsRestSVM:
    """One kernel SVM per level against all other levels; the highest margin wins, ties to the first level."""

    prep: Prepared
    target: str
    levels: list[str]
    weights: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, df: DataFrame, inputs: Sequence[str], target: str, c: float = 1.0, max_iter: int = 25,
            parallelism: int = 4, nominal: Sequence[str] = ()) -> "OneVsRestSVM":
        rows = df.where(F.col(target).isNotNull())
        prep = Prepared.fit(rows, inputs, nominal)
        rows = prep.complete(rows).cache()
        levels = sorted(r[0] for r in rows.select(target).distinct().collect())
        phi = prep.phi()
        fitted = dict(_concurrently(lambda lv: (lv, fit_weights(rows, phi, F.col(target) == lv, c, max_iter)),
                                    levels, parallelism))
        weights = [fitted[lv] for lv in levels]
        rows.unpersist()
        return cls(prep, target, levels, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a small table: preparation, levels and one weight row per level."""
        meta = json.dumps({"inputs": self.prep.inputs, "means": self.prep.means, "sds": self.prep.sds,
                           "nominal": self.prep.levels, "target": self.target, "levels": self.levels})
        rows = [(meta, i, [float(x) for x in w]) for i, w in enumerate(self.weights)]
        spark.createDataFrame(rows, "meta string, i int, weights array<double>").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneVsRestSVM":
        rows = spark.read.parquet(path).orderBy("i").collect()
        meta = json.loads(rows[0]["meta"])
        prep = Prepared(meta["inputs"], meta["means"], meta["sds"], meta["nominal"])
        return cls(prep, meta["target"], meta["levels"], [np.asarray(r["weights"], dtype=float) for r in rows])

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        phi = self.prep.phi()
        scores = F.array(*[margin(w, phi) for w in self.weights])
        m = self.prep.complete(df).select(*keep, scores.alias("_s"))
        best = F.array_position(F.col("_s"), F.array_max("_s"))
        lv = F.array(*[F.lit(x) for x in self.levels])
        return m.select(*keep, F.element_at(lv, best.cast("int")).alias("predicted"), F.array_max("_s").alias("score"))


@dataclass
class BinarySVM:
    """Kernel SVM for a 0/1 target; a positive score means 1."""

    prep: Prepared
    weights: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, inputs: Sequence[str], target: str, c: float = 1.0, max_iter: int = 25,
            nominal: Sequence[str] = ()) -> "BinarySVM":
        rows = df.where(F.col(target).isNotNull())
        prep = Prepared.fit(rows, inputs, nominal)
        return cls(prep, fit_weights(prep.complete(rows), prep.phi(), F.col(target) == 1, c, max_iter))

    def score(self) -> Column:
        return margin(self.weights, self.prep.phi())


def binary_svm(df: DataFrame, inputs: Sequence[str], target: str, keep: Sequence[str], c: float = 1.0,
               max_iter: int = 25, nominal: Sequence[str] = ()) -> DataFrame:
    """(keep..., score, predicted) of a kernel SVM for a 0/1 target, over rows with every input present."""
    model = BinarySVM.fit(df, inputs, target, c, max_iter, nominal)
    rows = model.prep.complete(df.where(F.col(target).isNotNull()))
    return rows.select(*keep, model.score().alias("score")).withColumn("predicted", F.when(F.col("score") > 0, 1).otherwise(0))
