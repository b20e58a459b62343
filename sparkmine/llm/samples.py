"""Labelled training samples and hold-out marks by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; a null id gives null."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` texts with their label (columns text, label), in one partition.

    The rows are those whose hashed ids come first, so the sample does not depend
    on the layout of the tables. Repeated and null ids and null labels are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    # The chosen ids are bounded by ``rows``, so copying them to every task is safe. Only the chosen rows move to one task.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").repartition(1)
