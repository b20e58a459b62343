"""Regression jobs against fits made again row by row or with NumPy."""

from __future__ import annotations

import numpy as np

from sparkmine.ml.regression import fit_overlapping
from sparkmine.plans import insurance, provider_models


def test_dfbetas_equal_fits_without_each_provider(spark, sf_tiny):
    d = provider_models.regression_data(spark, sf_tiny).toPandas()
    x, y = np.column_stack([np.ones(len(d)), d["x1"], d["x2"]]), d["y"].to_numpy()
    scale = np.sqrt(np.diag(np.linalg.inv(x.T @ x)))
    whole = np.linalg.lstsq(x, y, rcond=None)[0]
    got = provider_models.dfbetas(spark, sf_tiny).toPandas().pivot(index="provider_id", columns="term", values="dfbetas")
    assert len(got) == len(d)
    for i, provider in enumerate(d["provider_id"]):
        rest = np.arange(len(d)) != i
        beta, sse, rank, _ = np.linalg.lstsq(x[rest], y[rest], rcond=None)
        if rank == 3 and len(sse):
            want = (whole - beta) / (np.sqrt(sse[0] / (len(d) - 4)) * scale)
            assert np.allclose(got.loc[provider, ["intercept", "x1", "x2"]].to_numpy(float), want, atol=1e-7), provider


def test_inputs_that_add_up_keep_their_predictions(spark):
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=200), rng.integers(0, 3, 200)
    x = np.column_stack([a, *[np.where(b == k, 1.0, -1.0) for k in range(3)], np.zeros(200)])
    y = 3 * a + b * 10 + rng.normal(size=200)
    rows = spark.createDataFrame([(r.tolist(), float(t)) for r, t in zip(x, y)], "x array<double>, y double")
    beta = fit_overlapping(rows, "x", "y", 5)
    full = np.column_stack([np.ones(200), x])
    assert np.allclose(full @ beta, full @ np.linalg.lstsq(full, y, rcond=None)[0])
    assert not fit_overlapping(rows.limit(0), "x", "y", 5).any()


def test_claim_model_keeps_its_laws(spark, sf_small):
    got = insurance.insurance_claim_model(spark, sf_small).toPandas()
    table = insurance.claims(spark, sf_small).select("row_id", "claim_amount").toPandas()
    assert sorted(got["row_id"]) == sorted(table["row_id"])
    train = got[got["part"] == "train"]
    assert np.isclose(train["predicted"].mean(), train["claim_amount"].mean())
    assert 0 < len(train) < len(got) and train["part_ase"].iloc[0] <= train["claim_amount"].var(ddof=0) + 1e-9
    for _, part in got.groupby("part"):
        assert np.allclose(part["part_ase"], ((part["claim_amount"] - part["predicted"]) ** 2).mean())
