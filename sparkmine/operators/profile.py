"""Profiling operators: exact quantiles, moments, frequencies and box statistics.

Exact quantiles never gather a group into one task: rows are first counted per
distinct value, so equal values are one row, and running counts over the sorted
values then tell which value holds each requested position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from sparkmine.operators.ordering import join_null_safe as _null_safe_join, running_sums


def value_positions(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(by..., value, _from, _to): the 0-based sorted positions [_from, _to) that each distinct non-null value takes."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    reached = running_sums(counts, by, [value], {"_to": F.col("_n")})
    return reached.select(*by, value, (F.col("_to") - F.col("_n")).alias("_from"), "_to")


def group_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact linear-interpolation quantiles per group (position (n - 1) p, 0-based).

    Returns one row per group with one column per entry of ``probs``.
    """
    counted = value_positions(df.select(*by, F.col(value).cast("double").alias("_v")), by, "_v")
    sizes = counted.groupBy(*by).agg(F.max("_to").alias("_n"))
    targets = []
    for name, p in probs.items():
        exact = (F.col("_n") - 1) * F.lit(p)
        lo = F.floor(exact)
        targets.append(F.struct(F.lit(name).alias("q"), lo.alias("lo"), (exact - lo).alias("frac")))
    asked = _null_safe_join(counted, sizes, by).select(*by, "_v", "_from", "_to", F.explode(F.array(*targets)).alias("t"), "_n")
    holds = lambda at: (F.col("_from") <= at) & (at < F.col("_to"))
    lo, hi = F.col("t.lo"), F.least(F.col("t.lo") + 1, F.col("_n") - 1)
    per_q = asked.where(holds(lo) | holds(hi)).groupBy(*by, F.col("t.q").alias("q")).agg(
        F.max(F.when(holds(lo), F.col("_v"))).alias("vlo"), F.max(F.when(holds(hi), F.col("_v"))).alias("vhi"),
        F.first("t.frac").alias("frac"))
    per_q = per_q.select(*by, "q", (F.col("vlo") + F.col("frac") * (F.col("vhi") - F.col("vlo"))).alias("v"))
    return per_q.groupBy(*by).pivot("q", list(probs)).agg(F.first("v"))


def moments(value: Column) -> list[Column]:
    """n, mean, sample sd, bias-corrected skewness and excess kurtosis of a column."""
    n = F.count(value)
    sd = F.stddev_samp(value)
    g1 = F.skewness(value)
    g2 = F.kurtosis(value)
    nn = n.cast("double")
    skew = F.when((n >= 3) & (sd > 0), g1 * F.sqrt(nn * (nn - 1)) / (nn - 2))
    kurt = F.when((n >= 4) & (sd > 0), ((nn + 1) * g2 + 6) * (nn - 1) / ((nn - 2) * (nn - 3)))
    return [n.alias("n"), F.avg(value).alias("mean"), sd.alias("std"), skew.alias("skewness"), kurt.alias("kurtosis")]


def box_summary(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group."""
    vals = df.where(F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("v"))
    q = group_quantiles(vals, [by], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    joined = _null_safe_join(vals, q, [by])
    inside = (F.col("v") >= lo_fence) & (F.col("v") <= hi_fence)
    return joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("long").alias("n_outliers"),
    )


@pandas_udf(DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    """Standard normal CDF, vectorized over an Arrow batch."""
    erf = np.frompyfunc(math.erf, 1, 1)
    return pd.Series(0.5 * (1.0 + erf(z.to_numpy(dtype=float) / math.sqrt(2.0)).astype(float)))


def histogram(df: DataFrame, value: str, bin_width: float) -> DataFrame:
    """Bin counts with percentages and the count a fitted normal would put in each bin.

    The three moments come back as one row and enter the bin table as literals.
    """
    v = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    total, mu, sd = v.agg(F.count(F.lit(1)), F.avg("v"), F.stddev_samp("v")).first()
    bins = v.groupBy((F.floor(F.col("v") / F.lit(bin_width)) * F.lit(bin_width)).cast("double").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    if not total:
        return bins.select("bin_start", "n", F.lit(None).cast("double").alias("percent"), F.lit(None).cast("double").alias("normal_n"))
    if sd is None or sd == 0:
        normal = F.lit(None).cast("double")
    else:
        lo = (F.col("bin_start") - F.lit(mu)) / F.lit(sd)
        hi = (F.col("bin_start") + F.lit(bin_width) - F.lit(mu)) / F.lit(sd)
        normal = F.lit(float(total)) * (normal_cdf(hi) - normal_cdf(lo))
    return bins.select(
        "bin_start", "n", (F.lit(100.0) * F.col("n") / F.lit(float(total))).alias("percent"), normal.alias("normal_n")
    )
