"""Bayesian network classifiers: naive Bayes against a pandas calculation, structure choice and link tables."""

from __future__ import annotations

import math

import numpy as np

from sparkmine.plans import loans


def test_naive_bayes_brute_force(spark, sf_small):
    got = loans.naive_bayes(spark, sf_small).toPandas().set_index("loan_id").sort_index()
    data, names = loans.bayes_data(loans.loans(spark, sf_small))
    d = data.toPandas().set_index("loan_id").sort_index()
    n = {c: int((d["_c"] == c).sum()) for c in (0, 1)}
    score = np.full(len(d), math.log((n[1] + 1) / (n[0] + n[1] + 2)) - math.log((n[0] + 1) / (n[0] + n[1] + 2)))
    for v in names:
        k = d[v].nunique()
        tab = {c: d.loc[d["_c"] == c, v].value_counts() for c in (0, 1)}
        lp = [np.log((d[v].map(tab[c]).fillna(0) + 1) / (n[c] + k)) for c in (0, 1)]
        score += (lp[1] - lp[0]).to_numpy()
    want = 1 / (1 + np.exp(-score))
    assert np.allclose(got["p_bad"].to_numpy(), want)
    assert ((got["p_bad"] >= 0.5).astype(int) == got["predicted"]).all()


def test_best_network_choice(spark, sf_small):
    res = {r.structure: r for r in loans.best_bayes_network(spark, sf_small).collect()}
    assert list(res) == ["naive", "tree_augmented", "parent_child", "markov_blanket"]
    minority = loans.loans(spark, sf_small).agg({"bad": "avg"}).first()[0]
    for r in res.values():
        assert r.misclassification <= min(minority, 1 - minority) + 1e-9, r
    best = min(res.values(), key=lambda r: (r.misclassification, list(res).index(r.structure)))
    assert best.chosen == 1 and sum(r.chosen for r in res.values()) == 1


def test_network_link_table(spark):
    edges = spark.createDataFrame([("bad", "job"), ("bad", "loan"), ("job", "loan"), ("bad", "job")], "parent string, child string")
    rows = sorted((r.link_id or 0, r.parent, r.child, r.node_type or "") for r in loans.network_link_table(edges, "bad").collect())
    assert rows == [(0, "bad", "bad", "TARGET"), (0, "job", "job", "INPUT"), (0, "loan", "loan", "INPUT"),
                    (1, "bad", "job", ""), (2, "bad", "loan", ""), (3, "job", "loan", "")]
