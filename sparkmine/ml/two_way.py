"""Least-squares row and column effects of a large, sparse two-way table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.ml.reduce import sparse_gram


def _blocks(linked: np.ndarray) -> np.ndarray:
    """Smallest column that each column reaches over ``linked`` ones."""
    block = np.arange(len(linked))
    while True:
        lower = np.where(linked, block, len(linked)).min(axis=1)
        if (lower == block).all():
            return block
        block = lower


def row_effects(cells: DataFrame) -> DataFrame:
    """Effects of the rows in value = row effect + column effect + error, by least squares.

    ``cells`` has row, column and value, without nulls; a cell may repeat.
    Columns come from a bounded catalog, rows may be any number: each row's own
    effect is eliminated first, which leaves one equation per column. Rows that
    share a column, directly or through others, form a block, named after its
    smallest row; effects are only comparable within a block, where their sum
    over the cells is 0. Returns row, n (cells), block and effect.
    """
    sums = cells.groupBy("row", "column").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    means = sums.groupBy("row").agg(F.sum("n").alias("size"), (F.sum("total") / F.sum("n")).alias("mean"))
    sums = sums.join(means, "row").persist()
    shared, labels = sparse_gram(sums.withColumn("a", F.col("n") / F.sqrt("size")), "row", "column", "a")
    per_column = {r["column"]: r for r in sums.groupBy("column").agg(F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("rest")).collect()}
    left = np.diag([float(per_column[x].n) for x in labels]) - shared if labels else shared
    right = np.array([per_column[x].rest for x in labels])
    block, effect = _blocks(shared > 0), np.zeros(len(labels))
    for k in np.unique(block):
        # A block's columns are fixed up to one constant, so its first one stays 0.
        free = np.flatnonzero(block == k)[1:]
        effect[free] = np.linalg.solve(left[np.ix_(free, free)], right[free])
    kind = cells.schema["column"].dataType.simpleString()
    columns = cells.sparkSession.createDataFrame(list(zip(labels, block.tolist(), effect.tolist())), f"column {kind}, part long, shift double")
    rows = sums.join(columns, "column").groupBy("row", "part").agg(
        F.sum("n").alias("n"), (F.sum(F.col("total") - F.col("n") * F.col("shift")) / F.sum("n")).alias("raw"))
    centres = rows.groupBy("part").agg(F.min("row").alias("block"), (F.sum(F.col("n") * F.col("raw")) / F.sum("n")).alias("centre"))
    return rows.join(centres, "part").select("row", "n", "block", (F.col("raw") - F.col("centre")).alias("effect"))
