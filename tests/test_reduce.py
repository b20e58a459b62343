"""Principal components from distributed products."""

from __future__ import annotations

import numpy as np

from sparkmine.ml import reduce


def test_components_take_one_sum_per_core_from_many_small_partitions(spark, monkeypatch):
    x = np.random.default_rng(3).normal(size=(60, 5)) * [5.0, 3.0, 1.0, 0.5, 0.1]
    rows = spark.createDataFrame([(r.tolist(),) for r in x], "x array<double>").repartition(20)
    parts, product = [], reduce.gram_times

    def counted(df, *args):
        parts.append(df.rdd.getNumPartitions())
        return product(df, *args)

    monkeypatch.setattr(reduce, "gram_times", counted)
    total, n = reduce.column_sums(rows, "x")
    power, axes = reduce.top_eigen_implicit(rows, "x", 2, center=total / n, divisor=n)
    expected, directions = reduce.top_eigen(np.cov(x.T, bias=True), 2)
    assert n == 60 and np.allclose(total, x.sum(axis=0))
    assert np.allclose(power, expected) and np.allclose(axes, directions, atol=1e-6)
    assert max(parts) <= spark.sparkContext.defaultParallelism
