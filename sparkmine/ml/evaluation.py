"""Measures of how well scores order and predict outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.ordering import running_sums


def area_under_roc(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """(by..., auc): the exact share of (positive, negative) pairs in which the positive row scores higher, ties half.

    Rows are first counted per distinct score, and running counts of the
    negatives below each score give the number of pairs won, so no pair is
    formed and equal scores cost one row. ``label`` is 1 or 0; the area is
    null without both.
    """
    counts = scored.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"), F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("_neg"))
    below = running_sums(counts, by, [score], {"_upto": F.col("_neg")})
    won = F.sum(F.col("_pos") * (F.col("_upto") - F.col("_neg") / 2.0))
    pairs = F.sum("_pos").cast("double") * F.sum("_neg")
    return below.groupBy(*by).agg(F.when(pairs > 0, won / pairs).alias("auc"))
