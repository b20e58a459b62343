"""Exports that keep blanks, tables built per source folder, appended deliveries and newly billed procedures."""

import duckdb
import pytest
from pyspark.sql import types as T

from sparkmine.plans import patients, provider_tables
from sparkmine.sources.files import read_delimited, write_delimited
from sparkmine.sources.sinks import append_rows


def test_csv_keeps_blanks_around_text(spark, scratch_dir):
    rows = [("  padded ", 1), ("a, \"b\" ", 2), ("", 3), (None, 4)]
    table = spark.createDataFrame(rows, "name string, k int")
    write_delimited(table, scratch_dir + "/csv")
    back = read_delimited(spark, scratch_dir + "/csv", T.StructType.fromDDL("name string, k int"))
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_built_tables_follow_their_source(spark, sf_tiny, sf_small):
    assert provider_tables.materialize(spark, sf_tiny).count() < provider_tables.materialize(spark, sf_small).count()


def test_append_keeps_the_tables_columns(spark, scratch_dir):
    path = scratch_dir + "/table"
    spark.createDataFrame([(1, "a")], "k long, name string").write.parquet(path)
    delivery = spark.createDataFrame([("x", 2)], "note string, K int")
    with pytest.raises(ValueError):
        append_rows(spark, path, delivery)
    assert spark.read.parquet(path).count() == 1
    assert sorted(map(tuple, append_rows(spark, path, delivery, force=True).collect())) == [(1, "a"), (2, None)]


def test_new_procedures_equal_sql(spark, sf_small):
    duckdb.sql(f"CREATE OR REPLACE VIEW patient_procedures AS SELECT * FROM '{sf_small}/patient_procedures.parquet'")
    assert sorted(map(tuple, patients.new_procedures(spark, sf_small).collect())) == sorted(duckdb.sql(patients.EXCEPT_ROWS_SQL).fetchall())


def test_state_benchmarks_stand_around_one(spark, sf_small):
    rows = provider_tables.provider_state_benchmarks(spark, sf_small).toPandas()
    groups = rows.groupby(["state", "procedure_code"])["ave_provider_charge"]
    assert (rows.median_charge - groups.transform("median")).abs().max() < 1e-6
    assert (rows.n_providers == groups.transform("size")).all()
