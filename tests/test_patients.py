"""Episodes of care on small histories, with one patient that holds most rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from sparkmine.plans import patients

START = datetime(2013, 1, 1)


def billed(spark, rows):
    return spark.createDataFrame([(i, p, START + timedelta(days=d), c) for i, p, d, c in rows],
                                 "id long, global_proc_id int, service_date timestamp, count long")


def test_exactly_thirty_days_do_not_split(spark):
    rows = billed(spark, [(1, 7, 0, 2), (1, 7, 30, None), (1, 8, 61, 3), (2, 7, 5, None)])
    got = sorted(tuple(r) for r in patients.episodes(rows).collect())
    day = lambda n: START + timedelta(days=n)
    assert got == [(1, 1, day(0), day(30), 2, 1, 2, None), (1, 2, day(61), day(61), 1, 1, 3, 31), (2, 1, day(5), day(5), 1, 1, 0, None)]


def test_a_late_record_joins_two_episodes(spark):
    rows = [(1, 7, 0, 1), (1, 7, 50, 1)]
    assert patients.episodes(billed(spark, rows)).count() == 2
    assert patients.episodes(billed(spark, rows + [(1, 9, 25, 1)])).count() == 1


def test_one_patient_spans_many_tasks(spark):
    # 40 runs of 50 daily rows, 31 days apart, beside patients with one row each.
    hot = [(5, k % 9, run * 80 + k, 1) for run in range(40) for k in range(50)]
    rows = billed(spark, hot + [(i, 1, 3, 1) for i in range(10, 60)]).repartition(16)
    got = {(r.id, r.episode): r for r in patients.episodes(rows).collect()}
    assert len(got) == 90
    for run in range(40):
        e = got[(5, run + 1)]
        assert (e.start_date, e.n_days, e.n_procs, e.total_count) == (START + timedelta(days=run * 80), 50, 9, 50)
        assert e.days_since_previous == (31 if run else None)
