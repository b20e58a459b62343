"""Sources and sinks: exact round trips, build-once tables, keyed upserts and record scans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.operators.compare import compare_tables
from sparkmine.operators.reshape import concat_tagged
from sparkmine.plans import claims, loans, provider_tables
from sparkmine.sources import files, sinks
from tests.oracle import assert_matches


def _multiset(df):
    return sorted(tuple("<null>" if v is None else v for v in r) for r in df.collect())


def test_csv_round_trip_keeps_every_row(spark, odd_dir):
    back = provider_tables.csv_round_trip(spark, odd_dir)
    cols = back.columns
    src = claims.read_charges(spark, odd_dir).select(*cols)
    assert _multiset(back) == _multiset(src)


def test_csv_quotes_and_short_lines(spark, scratch_dir):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.DoubleType())])
    # Made-up rows with a comma, a quote, an empty string and a null.
    rows = [(1, 'x, "quoted"', 1.5), (2, "", None), (3, None, 2.0)]
    df = spark.createDataFrame(rows, schema)
    files.write_delimited(df, os.path.join(scratch_dir, "t"))
    files.write_delimited(df, os.path.join(scratch_dir, "t"))  # replaces, does not append
    back = files.read_delimited(spark, os.path.join(scratch_dir, "t"), schema)
    assert sorted(back.collect()) == sorted(df.collect())
    short = os.path.join(scratch_dir, "short.csv")
    with open(short, "w") as fh:
        fh.write("a,b,c\n7,seven\n")
    assert files.read_delimited(spark, short, schema).collect()[0].asDict() == {"a": 7, "b": "seven", "c": None}


def test_xml_round_trip_is_exact(spark, sf_small):
    back = loans.xml_round_trip(spark, sf_small)
    src = loans.loans(spark, sf_small)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_write_ranked_lines_follows_rank(spark, sf_small):
    lines = provider_tables.write_ranked_lines(spark, sf_small, n=25).orderBy("line_no").collect()
    ranked = provider_tables.top_k(spark, sf_small, k=25).orderBy("rank").collect()
    assert [r.line_no for r in lines] == list(range(1, 26))
    assert [r.value for r in lines] == [str(r.provider_id) for r in ranked]


def test_materialize_builds_once(spark, sf_tiny, scratch_dir):
    path = os.path.join(scratch_dir, "all_procs")
    calls = []

    def build():
        calls.append(1)
        return claims.all_procs(spark, sf_tiny)

    first = sinks.materialize(spark, path, build)
    again = sinks.materialize(spark, path, build)
    assert len(calls) == 1
    assert first.count() == again.count() == claims.all_procs(spark, sf_tiny).count()
    assert os.path.exists(os.path.join(path, "_SUCCESS"))


def test_materialize_query_matches_ingest(spark, sf_small, scratch_dir):
    out = provider_tables.materialize(spark, sf_small, os.path.join(scratch_dir, "m"))
    assert_matches(out, sf_small, f"SELECT provider_id, procedure_code, global_proc_id FROM ({claims.INGEST_PROVIDER_CHARGES_SQL})")


def test_compare_tables_reports_each_difference(spark):
    s = "id long, x double, t string"
    base = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, None), (3, 3.0, "c"), (4, None, "d")], s)
    other = spark.createDataFrame([(1, 1.4, "a"), (2, 2.6, None), (4, None, "D"), (5, 0.0, "e")], s)
    got = sorted(tuple(r) for r in compare_tables(base, other, ["id"], 0.5).collect())
    assert got == [
        (2, "changed", "x", "2.0", "2.6"),
        (3, "missing", None, None, None),
        (4, "changed", "t", "d", "D"),
        (5, "extra", None, None, None),
    ]


def test_concat_tagged_unions_columns(spark):
    a = spark.createDataFrame([(1, 10), (1, 10)], "id long, n long")
    b = spark.createDataFrame([(2, 20, "x")], "id long, n long, note string")
    out = concat_tagged({"inpatient": a, "outpatient": b})
    assert out.columns == ["id", "n", "note", "source"]
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, 10, None, "inpatient"), (1, 10, None, "inpatient"), (2, 20, "x", "outpatient")]


def test_scan_json_records_keeps_repeated_keys(spark):
    schema = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("amount", T.DoubleType())])
    docs = spark.createDataFrame(
        [(7, '{"row": {"row_id": 1, "amount": 0.0}, "row": {"row_id": 2, "amount": 12.5}}'), (8, '{"row": {"row_id": 3}}')],
        "h long, doc string",
    )
    got = [tuple(r) for r in files.scan_json_records(docs, "doc", "row", schema, keep=["h"]).orderBy("row_id").collect()]
    assert got == [(7, 0, 1, 0.0), (7, 1, 2, 12.5), (8, 0, 3, None)]


def test_read_inferred_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "inf")
    df = spark.createDataFrame([(1, 5_000_000_000, 1.5, "a"), (2, None, None, None)], "a long, b long, c double, d string")
    files.write_delimited(df, path)
    back = files.read_inferred(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "bigint", "double", "string"]
    assert sorted(back.collect(), key=lambda r: r.a)[1].asDict() == {"a": 2, "b": None, "c": None, "d": None}


def test_natural_sort_against_python(spark):
    import re

    from sparkmine.functions.keys import natural_sort_key

    # Made-up file names with digit runs, leading zeros and mixed case.
    names = ["img10.png", "img2.png", "img02.png", "img1.PNG", "Img3.png", "a.png", "img-1.png", "img", "10", "9b"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "image_id long, orig_name string")
    got = [r.orig_name for r in df.orderBy(natural_sort_key(F.col("orig_name")), "image_id").collect()]

    def key(s):
        out = []
        for run in re.findall(r"[0-9]+|[^0-9]+", s):
            if run[0].isdigit():
                st = run.lstrip("0")
                out.append((b"0", len(st), st, len(run)))
            else:
                out.append((run.encode(), 0, "", 0))
        return out

    assert got == sorted(names, key=key)


def test_materialize_replaces_an_incomplete_folder(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    spark.range(7).write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))
    build = lambda: spark.range(3)
    assert sinks.materialize(spark, path, build).count() == 3
    assert sinks.materialize(spark, path, lambda: spark.range(5)).count() == 3
