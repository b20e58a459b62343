"""Tidy reshaping: melt, cast, separate and vector packing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def melt(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    name: str = "_DIM_",
    value: str = "_MEASURE_",
) -> DataFrame:
    """Columns to rows; values default to every numeric column not in ids or exclude. NULLs stay rows."""
    if values is None:
        values = [
            f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and f.name not in ids and f.name not in exclude
        ]
    if not values:
        raise ValueError("melt needs at least one value column")
    cast = df.select(*ids, *[F.col(v).cast("double").alias(v) for v in values])
    return cast.unpivot(list(ids), list(values), name, value)


def melt_cast(df: DataFrame, ids: Sequence[str], measure_col: str, values: Sequence[str], levels: Sequence[str],
              name: str = "_DIM_") -> DataFrame:
    """Value columns become rows (``name``) and the levels of ``measure_col`` become columns."""
    long = df.unpivot([*ids, measure_col], list(values), name, "_v")
    dup = long.groupBy(*ids, measure_col, name).agg(F.count(F.lit(1)).alias("_c"))
    checked = long.join(dup, [*ids, measure_col, name]).withColumn(
        "_v", F.when(F.col("_c") > 1, F.raise_error(F.lit("melt_cast: duplicate cell"))).otherwise(F.col("_v"))
    )
    return checked.groupBy(*ids, name).pivot(measure_col, list(levels)).agg(F.first("_v"))


def separate_delimited(df: DataFrame, col: str, names: Sequence[str], lengths: Sequence[int], delimiters: str) -> DataFrame:
    """The i-th token (any delimiter character splits, runs count once) to the i-th name, cut to its length."""
    if len(names) < 2 or len(names) != len(lengths):
        raise ValueError("separate_delimited needs two or more names with one length each")
    cls = "[" + "".join("\\" + c if c in "]\\^-" else c for c in delimiters) + "]+"
    tokens = F.array_remove(F.split(F.col(col), cls), "")
    out = df
    for i, (n, ln) in enumerate(zip(names, lengths)):
        out = out.withColumn(n, F.substring(F.try_element_at(tokens, F.lit(i + 1)), 1, ln))
    return out.drop(col)


def separate_fixed(df: DataFrame, col: str, names: Sequence[str], positions: Sequence[int], lengths: Sequence[int]) -> DataFrame:
    """1-based fixed-position split into named columns; the source column is dropped."""
    if not (len(names) == len(positions) == len(lengths)) or min(list(positions) + list(lengths)) < 1:
        raise ValueError("separate_fixed needs equal-length lists of positive positions and lengths")
    out = df
    for n, p, ln in zip(names, positions, lengths):
        out = out.withColumn(n, F.substring(F.col(col), p, ln))
    return out.drop(col)


def unpack_vector(df: DataFrame, ids: Sequence[str], vector: str, prefix: str) -> DataFrame:
    """Array column to long rows (``prefix<position>``, value), positions from 0."""
    return df.select(*ids, F.posexplode(vector).alias("_pos", "value")).select(
        *ids, F.concat(F.lit(prefix), F.col("_pos").cast("string")).alias("column_name"), "value"
    )


def pack_vector(long: DataFrame, ids: Sequence[str], prefix: str, name: str = "pixels") -> DataFrame:
    """Inverse of ``unpack_vector``: order by the number in the column name (numeric order)."""
    num = F.regexp_extract(F.col("column_name"), "^" + prefix + r"(\d+)$", 1).cast("int")
    return long.groupBy(*ids).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(num.alias("i"), F.col("value").alias("v")))), lambda s: s["v"]).alias(name)
    )


def concat_tagged(parts: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Append tables over the union of their columns, tagging each row with its part's name.

    A column a part lacks is null on that part's rows; repeated rows are kept.
    The appends are a narrow union: no part is re-read or shuffled.
    """
    out = None
    for name, df in parts.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("concat_tagged needs at least one part")
    cols = [c for c in out.columns if c != tag]
    return out.select(*cols, tag)
