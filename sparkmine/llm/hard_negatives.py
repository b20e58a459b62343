"""Hard negatives by Fagin's threshold algorithm: rows of another label that score almost as high as an anchor's positives.

Rows are dealt to shards of bounded size. A shard keeps one sorted list per
dimension. For an anchor, the lists are read from the end that the sign of its
component favours; every row met is scored at once over all its dimensions. The
scores still possible for unmet rows fall with every step, and reading stops once
they lie below what has been found. Shards report their best rows, which are then
merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_dir

SHARD_VALUES = 1 << 20  # components held by a shard, and by a block of anchors
FIRST_STEP = 32


def _matrix(column: pa.ChunkedArray, exact: type) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(exact).reshape(len(values), -1)


class SortedLists:
    """Rows with one sorted list per dimension, read from either end."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.order = np.argsort(rows, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.sort(rows, axis=0).T

    def scan(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
        """Newly met rows, their scores, and the highest score that an unmet row can have (None once all are met)."""
        n, used = len(self.ids), np.flatnonzero(anchor)
        if not n or not len(used):
            yield np.arange(n), np.zeros(n, np.int64), None
            return
        up, weight = anchor[used] > 0, anchor[used]
        down, up = used[~up], used[up]
        seen, at, step = np.zeros(n, bool), 0, FIRST_STEP
        while at < n:
            to = min(n, at + step)
            met = np.zeros(n, bool)
            met[self.order[up, n - to : n - at]] = True
            met[self.order[down, at:to]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            edge = np.where(weight > 0, self.values[used, n - to], self.values[used, to - 1])
            yield new, (self.rows[new] @ anchor).astype(np.int64), int(edge @ weight) if to < n else None
            at, step = to, step * 2


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` by falling score, then rising id."""
    return np.lexsort((ids, -scores))[:k]


def _exact_type(*matrices: np.ndarray) -> type:
    """float64, whose products run fast, where every score fits exactly; else 64-bit integers."""
    reach = np.prod([float(np.abs(m).max(initial=0)) for m in matrices]) * max(m.shape[1] for m in matrices)
    return np.float64 if reach < 2**53 else np.int64


def _positives(k: int):
    """Each anchor's first ``k`` rows of its own label within a shard."""

    def search(key, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "positive_id": [], "score": []}
        if rows.num_rows and anchors.num_rows:
            ids, labels, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["code"], np.int64)
            wanted, of, a = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["code"], np.int64)
            exact = _exact_type(x, a)
            for label in np.unique(of):
                same = labels == label
                lists = SortedLists(ids[same], x[same].astype(exact))
                for anchor in np.flatnonzero(of == label):
                    near, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
                    for new, score, most in lists.scan(a[anchor].astype(exact)):
                        other = lists.ids[new] != wanted[anchor]
                        near, scores = np.append(near, lists.ids[new][other]), np.append(scores, score[other])
                        first = _best(scores, near, k)
                        near, scores = near[first], scores[first]
                        if most is None or (len(near) == k and most < scores[-1]):
                            break
                    found["anchor_id"].append(np.full(len(near), wanted[anchor]))
                    found["positive_id"].append(near)
                    found["score"].append(scores)
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *v]) for c, v in found.items()})

    return search


def _negatives(k: int, low: int, high: int):
    """For each window of an anchor, the first ``k`` rows of other labels whose score lies in it, within a shard."""

    def search(key, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "score": []}
        if rows.num_rows and anchors.num_rows:
            labels, x = rows["label"].to_numpy(), _matrix(rows["code"], np.int64)
            wanted, of, a = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["code"], np.int64)
            exact = _exact_type(x, a)
            lists = SortedLists(rows["vec_id"].to_numpy(), x.astype(exact))
            for anchor, windows in enumerate(anchors["windows"].to_pylist()):
                open_windows = {w["positive_id"]: w["score"] for w in windows}
                ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
                for new, score, most in lists.scan(a[anchor].astype(exact)):
                    other = labels[new] != of[anchor]
                    ids, scores = np.append(ids, lists.ids[new][other]), np.append(scores, score[other])
                    for positive, top in list(open_windows.items()):
                        inside = np.flatnonzero((100 * scores <= high * top) & (100 * scores >= low * top))
                        full = len(inside) >= k and most is not None and most < np.partition(scores[inside], -k)[-k]
                        if most is None or full or 100 * most < low * top:
                            first = inside[_best(scores[inside], ids[inside], k)]
                            for c, v in zip(found, (wanted[anchor], positive, top, ids[first], scores[first])):
                                found[c].append(np.broadcast_to(v, len(first)))
                            del open_windows[positive]
                    if not open_windows:
                        break
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *v]) for c, v in found.items()})

    return search


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256) -> DataFrame:
    """Hard negatives for every positive of every anchor.

    ``vectors`` has vec_id, label and embedding; ``anchor`` marks the rows to
    search for. Components become integers, floor(scale x component), and a row's
    score is its inner product with the anchor. An anchor's positives are its
    ``positives`` best other rows of the same label; the negatives of each are the
    ``negatives`` best rows of other labels that score from ``low`` to ``high``
    percent of it. Equal scores rank by vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows without id or label, and vectors that are null, empty or
    hold null or non-finite numbers, take no part; nor do vectors of another
    length than most. A repeated id counts once, with its smallest label and
    vector. Scores must fit a 64-bit integer.
    """
    checkpoint_dir(vectors.sparkSession)
    sound = F.expr("vec_id is not null and label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null"
                   " and not isnan(x) and abs(x) < double('infinity'))")
    code = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(sound).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), code.alias("code"), anchor.alias("anchor")).groupBy(
        "vec_id").agg(F.min(F.struct("label", "code", "anchor")).alias("r")).select("vec_id", "r.*").checkpoint()
    sizes = rows.groupBy(F.size("code").alias("width")).agg(F.count("*").alias("n"), F.sum(F.col("anchor").cast("int")).alias("anchors"))
    common = sizes.orderBy(F.desc("n"), "width").first()
    width, n, marked = common if common else (1, 0, 0)
    held = max(1, SHARD_VALUES // width)
    shards, blocks = max(1, -(-n // held)), max(1, -(-marked // held))
    rows = rows.where(F.size("code") == width)
    place = lambda salt, count: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    dealt = rows.select("vec_id", "label", "code", place(1, shards).alias("shard"), every(blocks).alias("block")).groupBy("shard", "block")
    anchors = rows.where("anchor").select("vec_id", "label", "code", place(2, blocks).alias("block"))

    near = dealt.cogroup(anchors.withColumn("shard", every(shards)).groupBy("shard", "block")).applyInArrow(
        _positives(positives), "anchor_id long, positive_id long, score long")
    rank = lambda key, other: F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), other))
    near = near.withColumn("rank", rank(["anchor_id"], "positive_id")).where(F.col("rank") <= positives)
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("windows"))
    asked = anchors.join(windows, "vec_id").checkpoint()

    hard = dealt.cogroup(asked.withColumn("shard", every(shards)).groupBy("shard", "block")).applyInArrow(
        _negatives(negatives, low, high), "anchor_id long, positive_id long, positive_score long, negative_id long, score long")
    hard = hard.withColumn("rank", rank(["anchor_id", "positive_id"], "negative_id")).where(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", F.col("score").alias("negative_score"))
