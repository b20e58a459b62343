"""Differences between two snapshots of a keyed table.

One full outer join on the key (a single shuffle of both sides) finds
missing and extra rows; changed cells are found per joined row with an array
of per-column tests that is exploded, so the report never pivots or collects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def compare_tables(base: DataFrame, other: DataFrame, key: Sequence[str], tolerance: float = 0.0) -> DataFrame:
    """(key..., status, column_name, base_value, other_value), one row per difference.

    status is ``missing`` (key only in ``base``), ``extra`` (only in ``other``) or
    ``changed`` for each shared column whose values differ: numbers by more
    than ``tolerance``, other types when not equal. A null differs from a
    value; two nulls are equal.
    """
    key = list(key)
    cols = [c for c in base.columns if c not in key and c in other.columns]
    types = {f.name: f.dataType for f in base.schema.fields}
    b = base.select(*key, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    o = other.select(*key, F.struct(*cols).alias("_o"), F.lit(True).alias("_in_o"))
    j = b.join(o, key, "full_outer")

    def differs(c: str):
        bv, ov = F.col(f"_b.{c}"), F.col(f"_o.{c}")
        if isinstance(types[c], _NUMERIC):
            gap = F.abs(bv.cast("double") - ov.cast("double")) > F.lit(float(tolerance))
            return F.when(bv.isNull() & ov.isNull(), False).when(bv.isNull() | ov.isNull(), True).otherwise(gap)
        return ~bv.eqNullSafe(ov)

    cells = F.array(*[
        F.when(differs(c), F.struct(F.lit(c).alias("column_name"), F.col(f"_b.{c}").cast("string").alias("base_value"),
                                    F.col(f"_o.{c}").cast("string").alias("other_value")))
        for c in cols
    ])
    changed = (
        j.where(F.col("_in_b") & F.col("_in_o"))
        .select(*key, F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("_d"))
        .select(*key, F.lit("changed").alias("status"), "_d.column_name", "_d.base_value", "_d.other_value")
    )
    null = F.lit(None).cast("string")
    missing = j.where(F.col("_in_o").isNull()).select(
        *key, F.lit("missing").alias("status"), null.alias("column_name"), null.alias("base_value"), null.alias("other_value"))
    extra = j.where(F.col("_in_b").isNull()).select(
        *key, F.lit("extra").alias("status"), null.alias("column_name"), null.alias("base_value"), null.alias("other_value"))
    return missing.unionByName(extra).unionByName(changed)
