"""Kernel SVMs: the feature map equals the kernel, accuracy floors, voting and DAG laws, save and load."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.ml import svm
from sparkmine.plans import loans


def test_feature_map_is_the_polynomial_kernel(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=4), rng.normal(size=4)
    df = spark.createDataFrame([tuple(float(v) for v in a), tuple(float(v) for v in b)], "x0 double, x1 double, x2 double, x3 double")
    phi = df.select(F.array(*svm.feature_map([F.col(f"x{i}") for i in range(4)])).alias("p")).collect()
    pa, pb = np.asarray(phi[0].p), np.asarray(phi[1].p)
    assert math.isclose(pa @ pb, (a @ b + 1.0) ** 2, rel_tol=1e-9)


@pytest.fixture(scope="module")
def job_truth(spark, sf_small):
    rows = loans.job_rows(spark, sf_small)
    truth = rows.select("loan_id", "job")
    top_share = truth.groupBy("job").count().agg(F.max("count")).first()[0] / truth.count()
    return truth, top_share


def _accuracy(pred, truth):
    j = pred.join(truth, "loan_id")
    return j.where(F.col("predicted") == F.col("job")).count() / j.count()


def test_binary_svm_accuracy(spark, sf_small):
    out = loans.svm_binary(spark, sf_small)
    d = out.join(loans.loans(spark, sf_small).select("loan_id", "bad"), "loan_id").toPandas()
    assert (d["predicted"] == d["bad"]).mean() >= (d["bad"] == 0).mean()
    assert 0 < d["predicted"].mean() <= 2 * d["bad"].mean()


def test_one_vs_all_beats_majority(spark, sf_small, job_truth):
    truth, share = job_truth
    assert _accuracy(loans.svm_one_vs_all(spark, sf_small), truth) >= share + 0.05


def test_one_vs_one_votes_and_accuracy(spark, sf_small, job_truth):
    truth, share = job_truth
    out = loans.svm_one_vs_one(spark, sf_small)
    assert out.where(F.aggregate("votes", F.lit(0), lambda a, v: a + v) != 15).count() == 0
    assert _accuracy(out, truth) >= share + 0.05


def test_dag_winner_wins_its_path(spark, sf_small):
    rows = loans.job_rows(spark, sf_small)
    model = svm.PairwiseSVM.fit(rows, loans.JOB_SVM_INPUTS, "job")
    walked = model.walk_dag(rows, ["loan_id"])
    margins = model.prep.complete(rows).select("loan_id", model.margins().alias("m"))
    pairs = {p: q for q, p in enumerate(model.pairs)}
    for r in walked.join(margins, "loan_id").limit(200).collect():
        k = model.levels.index(r.predicted)
        for step in r.path.split(","):
            i, j = (int(x) - 1 for x in step.split("-"))
            if k in (i, j):
                m = r.m[pairs[(i, j)]]
                assert (m >= 0) == (k == i)


def test_dag_cycle_example():
    # A three-level cycle 1 > 2, 2 > 3, 3 > 1 ends at level 2 on the DAG and level 1 by votes.
    model = svm.PairwiseSVM(svm.Prepared(["x"], [0.0], [1.0]), "t", ["a", "b", "c"])
    model.weights = {(0, 1): np.array([1.0, 0, 0]), (1, 2): np.array([1.0, 0, 0]), (0, 2): np.array([-1.0, 0, 0])}
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(1, 0.5)], "loan_id long, x double")
    assert model.walk_dag(df, ["loan_id"]).first().predicted == "b"
    v = model.vote(df, ["loan_id"]).first()
    assert v.predicted == "a" and v.votes == [1, 1, 1]


def test_saved_model_scores_the_same(spark, sf_small, scratch_dir):
    rows = loans.job_rows(spark, sf_small)
    model = svm.PairwiseSVM.fit(rows.where("loan_id % 2 = 0"), loans.JOB_SVM_INPUTS, "job")
    path = os.path.join(scratch_dir, "model")
    model.save(spark, path)
    new = rows.where("loan_id % 2 = 1")
    here = sorted(tuple(r) for r in model.vote(new, ["loan_id"]).collect())
    there = sorted(tuple(r) for r in loans.score_with_saved_model(spark.newSession(), path, new).collect())
    assert here == there


def test_margin_of_many_terms_can_be_planned(spark):
    terms = [F.col("id") + 0.5 * i for i in range(3000)]
    weights = np.resize([1.0, -2.0, 0.0], 3000)
    found = spark.range(1, 2).select(svm.margin(weights, terms).alias("m")).first()["m"]
    assert math.isclose(found, float(weights @ (1 + 0.5 * np.arange(3000))), rel_tol=1e-9)
