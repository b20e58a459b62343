"""Quantiles and draws on a column in which one value holds nine of ten rows."""

from __future__ import annotations

import numpy as np

from sparkmine.operators.features import draw_observed
from sparkmine.operators.profile import group_quantiles


def test_quantiles_with_one_hot_value(spark):
    rng = np.random.default_rng(1)
    v = np.where(rng.random(5000) < 0.9, 7.0, rng.normal(size=5000) * 10)
    g = rng.integers(0, 2, 5000)
    rows = spark.createDataFrame([(int(a), float(b)) for a, b in zip(g, v)] + [(None, 1.5), (3, None)], "g int, v double").repartition(9)
    probs = {"low": 0.03, "q1": 0.25, "high": 0.97, "top": 1.0}
    got = {r["g"]: r for r in group_quantiles(rows, ["g"], "v", probs).collect()}
    assert set(got) == {0, 1, None} and got[None]["low"] == 1.5
    for k in (0, 1):
        assert np.allclose([got[k][p] for p in probs], np.quantile(v[g == k], list(probs.values())))


def test_draws_follow_the_observed_shares(spark):
    # Nine of ten observed values are 7; a third of the rows are missing.
    rows = spark.createDataFrame([(i, None if i % 3 == 0 else 7.0 if i % 10 else float(i), None) for i in range(6000)],
                                 "id long, a double, b double")
    got = draw_observed(rows, "id", ["a", "b"]).toPandas()
    assert sorted(got["id"]) == list(range(0, 6000, 3)) and set(got["column_name"]) == {"a"}
    observed = {float(i) for i in range(6000) if i % 3 and i % 10 == 0} | {7.0}
    assert set(got["_drawn"]) <= observed and 0.86 < (got["_drawn"] == 7.0).mean() < 0.94
