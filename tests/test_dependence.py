"""Dependence searches on tables drawn from a known network, and the loan jobs against pandas counts."""

from __future__ import annotations

import numpy as np
import pytest

from sparkmine.ml import dependence
from sparkmine.ml.bayes import BayesNet
from sparkmine.ml.distributions import chi2_sf
from sparkmine.plans import loan_drivers
from sparkmine.plans.loans import loans

NAMES = ["cause", "effect", "far", "noise", "other_parent", "shared"]


@pytest.fixture(scope="module")
def known(spark):
    """cause -> target -> effect, target -> shared <- other_parent (either is enough), and far, a copy of cause with noise."""
    rng = np.random.default_rng(4)
    n = 6000
    flip = lambda x, p: np.where(rng.random(n) < p, 1 - x, x)
    cause, other, noise = (rng.integers(0, 2, n) for _ in range(3))
    target = flip(cause, 0.25)
    rows = zip(*(x.tolist() for x in (target, cause, flip(target, 0.2), flip(cause, 0.2), noise, other, flip(target | other, 0.1))))
    return spark.createDataFrame(list(rows), "_c int, " + ", ".join(f"{v} string" for v in NAMES)).cache()


def test_direct_neighbours_of_a_known_network(known):
    found = {r["column_name"]: r for r in dependence.direct_neighbours(dependence.profiles(known, "_c", NAMES), "_c", NAMES, 0.001)}
    assert {v for v in NAMES if found[v]["selected"]} == {"cause", "effect", "shared"}
    assert found["far"]["dependent"] == 1 and found["far"]["separated_by"] == "cause"


def test_blanket_holds_the_other_parent_of_a_child(known):
    found = {r["column_name"]: r for r in dependence.markov_blanket(dependence.profiles(known, "_c", NAMES), "_c", NAMES)}
    assert {"cause", "effect", "shared", "other_parent"} <= {v for v in NAMES if found[v]["in_blanket"]}
    assert not found["far"]["in_blanket"] and not found["noise"]["in_blanket"]


def test_networks_take_their_inputs_from_the_searches(known):
    assert set(BayesNet.fit(known, NAMES, "_c", "parent_child", alpha=0.001).inputs) == {"cause", "effect", "shared"}
    members = {v for e in BayesNet.fit(known, NAMES, "_c", "markov_blanket", alpha=0.001).edges for v in e}
    assert members == {"_c", "cause", "effect", "shared", "other_parent"}


def pandas_test(d, x, given):
    """G2 and degrees of freedom by walking over every layer's table."""
    g2, df = 0.0, 0
    for _, layer in d.groupby(given) if given else [(None, d)]:
        t = layer.groupby([x, "bad"]).size().unstack(fill_value=0).to_numpy(float)
        e = np.outer(t.sum(axis=1), t.sum(axis=0)) / t.sum()
        g2 += 2 * (t[t > 0] * np.log(t[t > 0] / e[t > 0])).sum()
        df += (t.shape[0] - 1) * (t.shape[1] - 1)
    return g2, df


def test_default_drivers_brute_force(spark, sf_small):
    d = loan_drivers.default_levels(loans(spark, sf_small)).toPandas()
    names = [c for c in d.columns if c != "bad"]
    rows = {r.column_name: r for r in loan_drivers.default_drivers(spark, sf_small).collect()}
    assert set(rows) == set(names)
    for x in names:
        g2, df = pandas_test(d, x, [])
        p = {z: chi2_sf(*pandas_test(d, x, [z])) for z in sorted(names) if z != x}
        best = max(p, key=p.get)
        dependent = chi2_sf(g2, df) < 0.05
        assert rows[x].g2 == pytest.approx(g2, abs=1e-6) and rows[x].df == df
        assert rows[x].separated_by == (best if dependent and p[best] >= 0.05 else None)
        assert rows[x].selected == int(dependent and p[best] < 0.05)


def test_blanket_gains_brute_force(spark, sf_small):
    d = loan_drivers.default_levels(loans(spark, sf_small)).toPandas()
    rows = {r.column_name: r for r in loan_drivers.default_markov_blanket(spark, sf_small).collect()}
    blanket = [x for x in rows if rows[x].in_blanket]
    for x in rows:
        g2, df = pandas_test(d, x, [s for s in blanket if s != x])
        assert rows[x].gain == pytest.approx(g2 - 2 * df, abs=1e-6)
        assert (rows[x].gain > 1e-6) == bool(rows[x].in_blanket)
