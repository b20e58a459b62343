"""Near-duplicate vectors by a forest of random projection trees.

Each tree halves the vectors again and again along random directions. Vectors
near a cut go to both sides, so close pairs rarely part, and hardly ever in all
trees. Vectors are compared only within leaves, by exact cosine. Directions and
cuts come from a bounded sample; every vector is dealt and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.components import local_roots
from sparkmine.operators.components import components
from sparkmine.session import checkpoint_dir
from sparkmine.sources.tables import read_table

TREES = 6
SAMPLE_ROWS = 50_000
LEAF_ROWS = 2_000
SAMPLED_LEAF = 16
COMPARED_AT_ONCE = 1 << 21


class Tree:
    """Random cuts as a list of (direction, cut, left, right); a negative child is leaf -1 - number."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, spill: float, rng: np.random.Generator):
        self.spill, self.nodes, self.leaves = spill, [], 0
        self.root = self._grow(sample, leaf_rows, rng)

    def _grow(self, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> int:
        if len(rows) > leaf_rows:
            for _ in range(4):  # a dense cluster that no direction spreads stays whole
                direction = rng.standard_normal(rows.shape[1])
                direction /= np.linalg.norm(direction)
                at = rows @ direction
                cut = float(np.median(at))
                left, right = at <= cut + self.spill, at > cut - self.spill
                if max(left.sum(), right.sum()) < 0.8 * len(rows):
                    k = len(self.nodes)
                    self.nodes.append(None)
                    self.nodes[k] = (direction, cut, self._grow(rows[left], leaf_rows, rng), self._grow(rows[right], leaf_rows, rng))
                    return k
        self.leaves += 1
        return -self.leaves

    def deal(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves and the positions of the rows that belong there."""
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            k, who = todo.pop()
            if k < 0:
                yield -1 - k, who
            elif len(who):
                direction, cut, left, right = self.nodes[k]
                at = rows[who] @ direction
                todo += [(left, who[at <= cut + self.spill]), (right, who[at > cut - self.spill])]


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose vectors have equal lengths."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grow_forest(vectors: DataFrame, rows: int, least: float) -> dict[int, list[Tree]]:
    """Trees for every vector length, from the SAMPLE_ROWS vectors whose hashed ids come first."""
    sample = vectors.orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    sizes = sample.value_lengths().to_numpy(zero_copy_only=False)
    # Vectors just at the limit differ by this along a random direction, as a standard deviation.
    forest = {}
    for size in np.unique(sizes):
        points = _matrix(sample.filter(pa.array(sizes == size)))
        leaf = max(SAMPLED_LEAF, LEAF_ROWS * len(sample) // max(rows, 1))
        rng = np.random.default_rng(11)
        forest[int(size)] = [Tree(points, leaf, np.sqrt((2 - 2 * least) / size), rng) for _ in range(TREES)]
    return forest


def _homes(spark: SparkSession, forest: dict[int, list[Tree]]) -> Column:
    """All leaves of a vector, numbered through the trees; of vectors of an unsampled length, one common leaf."""
    shared = spark.sparkContext.broadcast(forest)

    @F.arrow_udf("array<int>")
    def homes(column: pa.Array) -> pa.Array:
        found: list[list[int]] = [[] for _ in range(len(column))]
        sizes = column.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            who = np.flatnonzero(sizes == size)
            rows, first = _matrix(column.take(pa.array(who))), 0
            for tree in shared.value.get(int(size), []):
                for leaf, at in tree.deal(rows):
                    for k in who[at]:
                        found[k].append(first + leaf)
                first += tree.leaves
        return pa.array([x or [-1] for x in found], pa.list_(pa.int32()))

    return homes("vector")


def _compare(least: float):
    """Within one leaf: each vector's number of links, and the smallest vector that its links reach."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("rep")
        rep, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
        rows = _matrix(group["vector"].combine_chunks())
        lists = group["homes"].combine_chunks()
        width = lists.value_lengths().to_numpy()
        homes = np.full((len(rep), width.max()), -2)
        homes[np.arange(width.max()) < width[:, None]] = lists.flatten().to_numpy()
        here = group["home"][0].as_py()
        count, root = np.zeros(len(rep), np.int64), np.arange(len(rep))
        step = max(1, COMPARED_AT_ONCE // len(rep))
        for first in range(0, len(rep), step):
            a, b = np.nonzero(rows[first : first + step] @ rows.T >= least)
            a += first
            a, b = a[a < b], b[a < b]
            for part in range(0, len(a), COMPARED_AT_ONCE):
                x, y = a[part : part + COMPARED_AT_ONCE], b[part : part + COMPARED_AT_ONCE]
                # A pair counts in the first leaf that both share.
                earlier = np.zeros(len(x), bool)
                for k in range(homes.shape[1]):
                    leaf = homes[x, k]
                    known = (leaf >= 0) & (leaf < here)
                    if known.any():
                        earlier[known] |= (homes[y[known]] == leaf[known, None]).any(axis=1)
                x, y = x[~earlier], y[~earlier]
                count += np.bincount(x, copies[y], len(rep)).astype(np.int64) + np.bincount(y, copies[x], len(rep)).astype(np.int64)
                tied = np.flatnonzero(root != np.arange(len(rep)))
                root = local_roots(len(rep), np.concatenate([tied, x]), np.concatenate([root[tied], y]))
        linked = count > 0
        return pa.table({"rep": rep[linked], "links": count[linked], "root": rep[root[linked]]})

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links between vectors of equal labels and a cosine of at least ``least``.

    ``vectors`` has vec_id, embedding and label. Returns vec_id, n_links and
    component_id, the smallest vec_id that links reach. Equal vectors are
    compared once. Vectors that are null, zero or hold null or non-finite
    numbers, and those without a label, have no links. Vectors of different
    lengths are not compared. Rows with repeated ids count as vectors of their own.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    sound = F.expr(
        "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x)"
        " and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    )
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound"))
    groups = vectors.where("sound").groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).where("rep is not null").checkpoint()
    forest = grow_forest(groups, groups.count(), least)
    dealt = groups.withColumn("homes", _homes(spark, forest)).withColumn("home", F.explode("homes")).withColumn("length", F.size("vector"))
    found = dealt.groupBy("label", "length", "home").applyInArrow(_compare(least), "rep long, links long, root long").checkpoint()
    reached = components(found.select("rep", "root"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (
        groups.join(links, "rep", "left")
        .join(reached.withColumnRenamed("node", "rep"), "rep", "left")
        .select("label", "vector", F.expr("coalesce(links, 0) + copies - 1").alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    rest = vectors.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return vectors.where("sound").join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).unionByName(rest)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings: vec_id, n_links, component_id, kept (one vector of each group)."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
