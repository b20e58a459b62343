"""Exact ROC areas, the kernel map with nominal inputs, and the model comparisons' own laws."""

from __future__ import annotations

import numpy as np
import pytest

from sparkmine.ml import svm
from sparkmine.ml.evaluation import area_under_roc
from sparkmine.plans import loan_models


def pair_share(score, label):
    """Share of (bad, good) pairs that the score orders rightly, ties half, pair by pair."""
    bad, good = score[label == 1], score[label == 0]
    return np.mean((bad[:, None] > good) + 0.5 * (bad[:, None] == good))


def test_area_under_roc_with_ties(spark):
    rng = np.random.default_rng(3)
    score, label, group = rng.integers(0, 12, 900) / 4, rng.integers(0, 2, 900), rng.integers(0, 2, 900)
    score[:400] = 1.0
    rows = spark.createDataFrame([(int(g), float(s), int(y)) for g, s, y in zip(group, score, label)] + [(9, 1.0, 1)],
                                 "g int, score double, label int").repartition(7)
    got = {r["g"]: r["auc"] for r in area_under_roc(rows, ["g"]).collect()}
    assert got[9] is None
    for g in (0, 1):
        assert got[g] == pytest.approx(pair_share(score[group == g], label[group == g]))


def test_kernel_with_a_nominal_input(spark):
    rows = spark.createDataFrame([(1.0, 4.0, "a"), (2.0, 1.0, "b"), (5.0, 3.0, "c"), (0.0, 2.0, "a")], "p double, q double, k string")
    prep = svm.Prepared.fit(rows, ["p", "q"], ["k"])
    phi = np.array([list(r[0]) for r in rows.select(svm.F.array(*prep.phi())).collect()])
    d = rows.toPandas()
    z = ((d[["p", "q"]] - d[["p", "q"]].mean()) / d[["p", "q"]].std()).to_numpy()
    x = np.column_stack([z, *[(d["k"] == v).astype(float) for v in "abc"]])
    assert np.allclose(phi @ phi.T, (x @ x.T + 1) ** 2)


def test_champion_agrees_with_its_scores(spark, sf_small):
    got = loan_models.loan_default_champion(spark, sf_small).toPandas()
    d = loan_models.loans(spark, sf_small).select("loan_id", "bad").toPandas()
    assert len(got) == 3 * len(d) and got["score"].notna().all()
    held = got[got["part"] == "validate"].merge(d, on="loan_id")
    areas = {m: pair_share(g["score"].to_numpy(), g["bad"].to_numpy()) for m, g in held.groupby("model")}
    assert min(areas.values()) >= 0.7, areas
    assert set(got.loc[got["chosen"] == 1, "model"]) == {max(sorted(areas), key=areas.get)}


def test_svm_methods_share_their_votes(spark, sf_small):
    got = loan_models.svm_method_comparison(spark, sf_small).toPandas()
    right = got[(got["part"] == "validate") & (got["actual"] == got["predicted"])].groupby("method").size()
    assert set(got.loc[got["chosen"] == 1, "method"]) == {max(sorted(right.index), key=right.get)}
    votes = got[got["method"] == "one_vs_one"].set_index("loan_id")
    dag = got[got["method"] == "dag"].set_index("loan_id")["predicted"]
    levels = sorted(set(got["actual"]))
    full = votes[votes["votes"].map(max) == len(levels) - 1]
    assert len(full) and (dag[full.index] == full["predicted"]).all()
    assert votes["votes"].map(sum).eq(len(levels) * (len(levels) - 1) // 2).all()
