"""Writers that replace their target, and build-once tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import output_dir


def write_replace(df: DataFrame, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Write ``df`` to ``path`` replacing any earlier copy, then read the written table back.

    Reading back cuts the lineage, so later steps reuse the written rows instead
    of recomputing them.
    """
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).options(**options).load(path)


def write_job_table(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    """Write one named table of a job into the shared output folder and return it re-read."""
    return write_replace(df, os.path.join(output_dir(spark, job), table))


def _exists_complete(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def materialize(spark: SparkSession, path: str, build) -> DataFrame:
    """Return the table at ``path``; build and write it first when no complete copy exists.

    A table counts as complete only when its ``_SUCCESS`` marker exists. The
    build is written to a fresh sibling folder and renamed into place, so a job
    stopped mid-write never leaves a partial table at ``path``. An incomplete
    folder found there is renamed first and kept beside the table.
    """
    if not _exists_complete(spark, path):
        df = build()
        staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging)
        jvm = spark._jvm
        src = jvm.org.apache.hadoop.fs.Path(staging)
        dst = jvm.org.apache.hadoop.fs.Path(path)
        fs = dst.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(dst):
            aside = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.incomplete-{uuid.uuid4().hex}")
            if not fs.rename(dst, aside):
                raise RuntimeError(f"could not move the incomplete table at {path} aside")
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not move the built table into {path}")
    return spark.read.parquet(path)


def append_rows(spark: SparkSession, path: str, delivery: DataFrame, force: bool = False) -> DataFrame:
    """Add rows to the Parquet table at ``path``, which keeps its own columns and types; returns the table.

    Columns match by name in any case; those that the delivery lacks are null.
    A column that the table lacks is dropped with ``force`` and otherwise an
    error, raised before anything is written.
    """
    schema = spark.read.parquet(path).schema
    given = {c.lower(): c for c in delivery.columns}
    unknown = set(given) - {f.name.lower() for f in schema}
    if unknown and not force:
        raise ValueError(f"the table has no column {', '.join(sorted(unknown))}")
    value = lambda f: F.col(f"`{given[f.name.lower()]}`") if f.name.lower() in given else F.lit(None)
    delivery.select(*[value(f).cast(f.dataType).alias(f.name) for f in schema]).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
