"""Turn a table of documents into packed training sequences.

Four stages: documents of low quality go, then toxic ones, then all but one of
every group of near-copies; the rest is packed into windows. Each stage reads
what the one before has written, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import line_quality, packing, simhash, toxicity
from sparkmine.session import output_dir
from sparkmine.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad."""
    model = line_quality.learn(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(line_quality.quality(spark, model) >= 0.5)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(spark, model) < 0.5)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-copies.

    Rows are told apart by id and text, so different texts that share an id, and
    documents without one, are judged like all others.
    """
    key = F.xxhash64("doc_id", "text")
    found = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", key).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def pack_rest(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_first_copies),
    ("packing", pack_rest),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = output_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
