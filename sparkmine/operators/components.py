"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_dir


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour; counted before the shuffle, so a node with many links is one row a task."""
    return links.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Move the links of every node to larger neighbours onto its smallest neighbour."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    lowest = _lowest(both).withColumn("lowest", F.least("node", "lowest"))
    return (
        both.join(lowest, "node").where("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Move the links of every node to smaller neighbours onto the smallest of them."""
    moved = links.join(_lowest(links), "node")
    return (
        moved.select(F.explode(F.array(F.struct("node", "lowest"), F.struct(F.col("other").alias("node"), "lowest"))).alias("x"))
        .select("x.node", F.col("x.lowest").alias("other"))
        .where("node > other")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every linked node but the smallest ones themselves.

    ``links`` has two long columns; their order, repeats, links of a node to
    itself and nulls do not matter. Returns (node, component). Alternates two
    kinds of star contraction until nothing moves, which takes few steps even
    for long chains. Every step is written to the checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node > other").distinct().checkpoint()
    state = None
    while True:
        # An exact signature of the link set: equal sets give equal sums.
        now = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(node, other) as decimal(20, 0)))")).first()
        if now == state or not now[0]:
            return links.select("node", F.col("other").alias("component"))
        state = now
        links = _small_star(_large_star(links)).checkpoint()
