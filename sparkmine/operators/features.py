"""Feature preparation: imputation, capping, rare-level pooling, signed dummies, scaling, binning.

Column statistics come back from one aggregate per step (a few numbers per
column) and enter the row-level expressions as literals, so every transform
is a single narrow projection over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.keys import hash_uniform
from sparkmine.operators.ordering import carry_forward
from sparkmine.operators.profile import value_positions


def column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, dict]:
    """Mean, sample sd, min, max and non-null count of each column, in one aggregate."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x), F.stddev_samp(x), F.min(x), F.max(x), F.count(x)]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        m, s, lo, hi, n = row[5 * i: 5 * i + 5]
        out[c] = {"mean": m, "sd": s, "min": lo, "max": hi, "n": n}
    return out


def category_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each category."""
    return {c: sorted(r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().collect()) for c in cols}


def zscore(x: Column, mean, sd) -> Column:
    """(x - mean) / sd; 0 for a constant column; null stays null."""
    if mean is None:
        return F.lit(None).cast("double")
    if not sd:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x.cast("double") - F.lit(mean)) / F.lit(sd)


def long_form(df: DataFrame, ids: Sequence[str], exprs: dict[str, Column], name: str = "column_name",
              value: str = "value") -> DataFrame:
    """One row per id and named expression."""
    structs = [F.struct(F.lit(n).alias(name), e.alias(value)) for n, e in exprs.items()]
    return df.select(*ids, F.explode(F.array(*structs)).alias("_s")).select(*ids, f"_s.{name}", f"_s.{value}")


def standardize(df: DataFrame, cols: Sequence[str], method: str = "std") -> dict[str, Column]:
    st = column_stats(df, cols)
    out = {}
    for c in cols:
        s = st[c]
        if method == "mean":
            out[c] = F.col(c).cast("double") - F.lit(s["mean"]) if s["mean"] is not None else F.lit(None).cast("double")
        else:
            out[c] = zscore(F.col(c), s["mean"], s["sd"])
    return out


def cap_expressions(df: DataFrame, cols: Sequence[str], n_sd: float = 3.0) -> tuple[dict[str, Column], dict[str, Column]]:
    """Capped value and a moved flag per column: limits mean -/+ n_sd sample sd."""
    st = column_stats(df, cols)
    capped, moved = {}, {}
    for c in cols:
        m, s = st[c]["mean"], st[c]["sd"]
        x = F.col(c).cast("double")
        if m is None or s is None:
            capped[c], moved[c] = x, F.lit(False)
            continue
        lo, hi = m - n_sd * s, m + n_sd * s
        capped[c] = F.when(x > hi, F.lit(hi)).when(x < lo, F.lit(lo)).otherwise(x)
        moved[c] = (x > hi) | (x < lo)
    return capped, moved


def equal_width_bins(df: DataFrame, cols: Sequence[str], bins: int = 5) -> dict[str, Column]:
    st = column_stats(df, cols)
    out = {}
    for c in cols:
        lo, hi = st[c]["min"], st[c]["max"]
        x = F.col(c).cast("double")
        if lo is None:
            out[c] = F.lit(None).cast("int")
        elif hi == lo:
            out[c] = F.when(x.isNotNull(), F.lit(1))
        else:
            w = (hi - lo) / bins
            # least() skips nulls, so a missing value is kept missing explicitly.
            out[c] = F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins))).cast("int")
    return out


def draw_observed(df: DataFrame, key: str, cols: Sequence[str], seed: int = 12345) -> DataFrame:
    """Fill nulls with draws from each column's observed values, proportional to frequency.

    A draw picks the observed value at a hash-uniform position in the column's
    sorted non-null values, which is a frequency-weighted draw. Each distinct
    value is one row at the first position it takes, and a draw takes the latest
    value at or before its own position, so a frequent value costs no more than
    a rare one.
    """
    long = long_form(df, [key], {c: F.col(c).cast("double") for c in cols})
    held = value_positions(long, ["column_name"], "value")
    sizes = held.groupBy("column_name").agg(F.max("_to").alias("_n"))
    position = F.floor(hash_uniform(F.col(key), seed, F.col("column_name")) * F.col("_n")).cast("long")
    wanted = long.where(F.col("value").isNull()).join(F.broadcast(sizes), "column_name").select(
        key, "column_name", position.alias("_pos"), "value", F.lit(True).alias("_wanted"))
    starts = held.select("column_name", F.col("_from").alias("_pos"), "value", F.lit(False).alias("_wanted"))
    filled = carry_forward(wanted.unionByName(starts, allowMissingColumns=True), ["column_name"], ["_pos", "_wanted"], "_drawn", "value")
    return filled.where("_wanted").select(key, "column_name", "_drawn")
