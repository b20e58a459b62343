"""Reading the named Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; projections and filters reach the scan."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows over a few tasks per core.

    Images compress so well that a file read by one task can hold far more work than one task should do.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism)
