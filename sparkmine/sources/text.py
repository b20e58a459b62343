"""Plain-text sources and sinks: one document per line, ranked lines out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.ordering import row_index


def read_lines(spark: SparkSession, path: str, max_len: int | None = 140) -> DataFrame:
    """(line_no, text): every line of the files under ``path`` in file order, cut to ``max_len`` characters if given.

    File order is (file path, split start, position in split); lines of a large
    file stay split across tasks and are numbered by a distributed row index.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("_f"),
        F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_m"),
    )
    numbered = row_index(raw, ["_f", "_b", "_m"], "line_no")
    return numbered.select("line_no", (F.substring("text", 1, max_len) if max_len else F.col("text")).alias("text"))


def write_lines(df: DataFrame, col: str, order: list, path: str) -> None:
    """Write one value per line, no header, in the given order, replacing the target (one file)."""
    df.orderBy(*order).select(F.col(col).cast("string")).coalesce(1).write.mode("overwrite").text(path)
