"""Delimited, XML and JSON-text sources and sinks.

Writers replace their target. Readers take a declared schema wherever the
caller has one, so types never depend on a sample of the data; schema
inference is offered only for exports whose columns are not known up front.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_delimited(df: DataFrame, path: str, header: bool = True) -> None:
    """CSV with a header, replacing the target; text holding a comma or a quote is quoted.

    Null stays an empty unquoted field, while an empty string is written as
    ``""``, so the two remain distinguishable on the way back. Blanks around text stay.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """CSV under a declared schema; a short line pads its missing fields with null.

    An empty unquoted field reads as null and a quoted ``""`` as the empty
    string: the null marker is set to a character that never occurs in text.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("nullValue", "\u0000")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """CSV with types inferred from the values.

    Whole numbers become ``int`` when every value fits in 32 bits and ``bigint``
    otherwise, other numbers ``double``, anything else ``string``; empty fields
    are null. Inference reads the files once before the real scan.
    """
    return spark.read.option("header", header).option("inferSchema", True).option("escape", '"').csv(path)


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str = "rows") -> None:
    """One ``row_tag`` element per row with a child element per column; null columns are left out."""
    df.write.mode("overwrite").format("xml").option("rowTag", row_tag).option("rootTag", root_tag).save(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | None = None) -> DataFrame:
    """One row per ``row_tag`` element; with a schema, numeric text is coerced to the declared types."""
    reader = spark.read.format("xml").option("rowTag", row_tag)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_json_records(df: DataFrame, text_col: str, key: str, schema: T.StructType,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Every record stored under a repeated ``key`` of a flat JSON object text, one row each.

    A JSON parser keeps only one value of a repeated key, so the records are
    cut out with a pattern over ``"key": {...}`` (records are flat objects),
    numbered with ``posexplode`` and parsed one by one with ``from_json``.
    Columns in ``keep`` are carried along from the source row.
    """
    pattern = '"' + key + r'"\s*:\s*(\{[^{}]*\})'
    found = df.select(*keep, F.regexp_extract_all(F.col(text_col), F.lit(pattern), 1).alias("_recs"))
    exploded = found.select(*keep, F.posexplode("_recs").alias("record_no", "_rec"))
    parsed = exploded.select(*keep, "record_no", F.from_json("_rec", schema).alias("_r"))
    return parsed.select(*keep, "record_no", *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])
