"""Arrival estimates, chains of procedures and provider price indexes on small rows and against brute force."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np

from sparkmine.ml.sequences import frequent_chains
from sparkmine.ml.two_way import row_effects
from sparkmine.plans import billing_history, provider_models
from sparkmine.plans.claims import INGEST_PROVIDER_CHARGES_SQL
from tests.oracle import duckdb_frame


def test_growth_of_earlier_months_is_expected_of_later_ones(spark):
    # Of four November billings one arrives a month late and one after the date of the estimate; December has three so far.
    rows = [(k, 1, datetime(2014, 11, 5), datetime(2014, 11, 9)) for k in range(2)]
    rows += [(2, 1, datetime(2014, 11, 5), datetime(2014, 12, 9)), (3, 1, datetime(2014, 11, 5), datetime(2015, 3, 1))]
    rows += [(k, 2, datetime(2014, 12, 31), datetime(2014, 12, 31)) for k in range(3)]
    rows += [(0, 2, datetime(2014, 12, 31), datetime(2015, 2, 1)), (7, 2, datetime(2015, 1, 1), datetime(2015, 1, 1))]
    schema = "id long, global_proc_id int, service_date timestamp, received_at timestamp"
    got = sorted(tuple(r) for r in billing_history.completion(spark.createDataFrame(rows, schema)).collect())
    assert got == [(date(2014, 11, 1), 3, 3.0, 4), (date(2014, 12, 1), 3, 4.5, 3)]
    assert billing_history.completion(spark.createDataFrame([], schema)).count() == 0


def test_chains_need_later_dates(spark):
    day = lambda n: datetime(2014, 1, 1) + timedelta(days=n)
    rows = [(1, 5, day(0)), (1, 6, day(0)), (1, 5, day(3)), (1, 5, day(3)), (2, 7, day(1)), (2, 5, day(2)), (2, 6, day(4)), (3, 8, day(1))]
    found = frequent_chains(spark.createDataFrame(rows, "entity long, item int, at timestamp"), min_support=30)
    got = {(r.first, r.second, r.third): (r.n, round(r.confidence, 3)) for r in found.collect()}
    assert got == {(5, 5, None): (1, 0.5), (6, 5, None): (1, 0.5), (5, 6, None): (1, 0.5), (7, 5, None): (1, 1.0),
                   (7, 6, None): (1, 1.0), (7, 5, 6): (1, 1.0)}


def test_chains_of_no_entities(spark):
    assert frequent_chains(spark.createDataFrame([], "entity long, item int, at timestamp")).count() == 0


def test_effects_compare_within_a_block(spark):
    # Rows 1 to 3 are linked through columns a and b; row 9 stands alone.
    rows = [(1, "a", 1.0), (2, "a", 2.0), (2, "b", 5.0), (3, "b", 4.0), (9, "c", 7.0)]
    got = {r["row"]: r for r in row_effects(spark.createDataFrame(rows, "row long, column string, value double")).collect()}
    assert [got[k].block for k in (1, 2, 3, 9)] == [1, 1, 1, 9]
    # Row 2 has two cells, so the effects add up to 0 over the four of them.
    assert np.allclose([got[k].effect for k in (1, 2, 3, 9)], [-0.5, 0.5, -0.5, 0.0])


def test_price_index_equals_dense_least_squares(spark, sf_small):
    rows = duckdb_frame(sf_small, f"SELECT provider_id, procedure_code, ln(ave_provider_charge) AS y FROM ({INGEST_PROVIDER_CHARGES_SQL}) "
                                  "WHERE ave_provider_charge > 0 AND isfinite(ave_provider_charge)")
    provider, i = np.unique(rows["provider_id"], return_inverse=True)
    code, j = np.unique(rows["procedure_code"], return_inverse=True)
    design = np.zeros((len(rows), len(provider) + len(code)))
    design[np.arange(len(rows)), i] = design[np.arange(len(rows)), len(provider) + j] = 1
    effect = np.linalg.lstsq(design, rows["y"].to_numpy(), rcond=None)[0][: len(provider)]
    got = provider_models.provider_price_index(spark, sf_small).toPandas().sort_values("provider_id")
    assert got["provider_id"].tolist() == provider.tolist() and got["n_procedures"].tolist() == np.bincount(i).tolist()
    for _, mine in got.reset_index(drop=True).groupby("block"):
        k = mine.index.to_numpy()
        centred = effect[k] - np.average(effect[k], weights=np.bincount(i)[k])
        assert np.allclose(np.log(mine["price_index"]), centred, atol=1e-8)


def test_price_index_of_odd_rows(spark, odd_dir):
    got = provider_models.provider_price_index(spark, odd_dir).toPandas()
    assert got["provider_id"].is_unique and np.isfinite(got["price_index"]).all()
