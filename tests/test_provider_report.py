"""Provider distance ranking against a NumPy calculation, and the report's joins."""

from __future__ import annotations

import numpy as np

from sparkmine.plans import claims, provider_report


def test_distance_rank_brute_force(spark, sf_small):
    out = provider_report.provider_distance_outliers(spark, sf_small, n=5).toPandas().set_index("provider_id")
    prof = claims.provider_features(spark, sf_small).toPandas().set_index("provider_id")
    x = prof[provider_report.DISTANCE_FEATURES].astype(float)
    sd = x.std(ddof=1)
    z = ((x - x.mean()) / sd.where(sd > 0)).where(lambda d: d.notna(), 0.0)
    z.loc[:, sd == 0] = 0.0
    dist = np.sqrt((z ** 2).sum(axis=1))
    assert np.allclose(out.loc[dist.index, "distance"].to_numpy(), dist.to_numpy())
    order = sorted(dist.index, key=lambda i: (-dist[i], i))
    assert [int(out.at[i, "rank"]) for i in order] == list(range(1, len(order) + 1))
    assert set(out.index[out["is_farthest"] == 1]) == set(order[:5])
    assert out["cluster"].min() >= 1


def test_risk_report_one_row_per_provider(spark, sf_small):
    rep = provider_report.provider_risk_report(spark, sf_small)
    prof = claims.provider_features(spark, sf_small)
    assert rep.count() == prof.count() == rep.select("provider_id").distinct().count()
    total = claims.all_procs(spark, sf_small).select("global_proc_id").distinct().count()
    assert rep.agg({"charge_wins": "sum"}).first()[0] == total
