"""Hard negatives and product codes against brute force over all rows, on vectors with ties, copies and odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import hard_negatives as hn
from sparkmine.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, extra string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(8)
    centre = rng.normal(size=(6, 32))
    x = centre[rng.integers(0, 6, 900)] + rng.normal(size=(900, 32)) * 0.6
    x[300:600] = x[0]  # one vector holds a third of all rows
    x[600:620] = 0
    rows = [(i, [float(np.float32(v)) for v in r], int(rng.integers(0, 3)), "") for i, r in enumerate(x / 4)]
    odd = [(2000, None, 1, ""), (2001, [1.0] * 31 + [None], 1, ""), (2002, [math.nan] * 32, 1, ""), (2003, [math.inf] * 32, 1, ""),
           (2004, [0.5] * 32, None, ""), (2005, [], 1, ""), (2006, [0.5] * 7, 1, "")]
    return rows, spark.createDataFrame(rows + odd, SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("held", [1 << 20, 3000])
def test_negatives_brute_force(vectors, held, monkeypatch):
    monkeypatch.setattr(hn, "SHARD_VALUES", held)  # the small value makes many shards and anchor blocks
    rows, table = vectors
    ids, label = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    want = set()
    for a in range(0, 900, 10):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [k for k in order if label[k] == label[a] and k != a][:5]:
            hard = [k for k in order if label[k] != label[a] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
            want |= {(a, int(p), r + 1, int(k), int(score[p]), int(score[k])) for r, k in enumerate(hard[:3])}
    got = [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(want) and set(got) == want


def test_lists_stop_before_the_end():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(4000, 4)) * 100
    lists, anchor = hn.SortedLists(np.arange(4000), np.floor(rows)), np.array([50.0, -20.0, 0.0, 30.0])
    met, best = 0, -np.inf
    for new, score, most in lists.scan(anchor):
        met, best = met + len(new), max(best, score.max())
        if most is None or most < best:
            break
    assert best == (np.floor(rows) @ anchor).max() and met < 2000


def test_codes_brute_force(vectors):
    rows, table = vectors
    kept = rows + [(2004, [0.5] * 32, None, "")]
    x = np.floor(np.array([r[1] for r in kept]) * 256).astype(np.int64).reshape(len(kept), 16, 2)
    books = x[:64].transpose(1, 0, 2).copy()
    nearest = lambda: ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
    for _ in range(2):
        at = nearest().argmin(axis=2)
        for p in range(16):
            for k in np.unique(at[p]):
                members = x[at[p] == k, p]
                books[p, k] = members.sum(axis=0) // len(members)
    codes, error = nearest().argmin(axis=2).T, nearest().min(axis=2).sum(axis=0)
    found, fitted = vc.compress(table)
    assert (fitted == books).all()
    got = {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()}
    assert got == {r[0]: ("".join(f"{c:02x}" for c in codes[i]), error[i]) for i, r in enumerate(kept)}


def test_vector_operators_without_rows(vectors):
    none = vectors[1].limit(0)
    assert hn.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    assert vc.compress(none)[0].count() == 0
