"""Chains of two or three items that many entities go through in the same order.

Items come from a bounded catalog. An entity's history is its distinct (item,
time) visits, so its size is bounded by the catalog and the calendar, however
many rows the entity has. Every task adds up one count per chain and never emits
an entity's chains; chains of three are counted only where both links are frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEVER = np.iinfo(np.int64).max


def _visits(batches: Iterator[pd.DataFrame], labels: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Per entity its items, as places in ``labels``, and the ascending times of each."""
    for pdf in batches:
        for item, at in zip(pdf["item"], pdf["at"]):
            place = np.searchsorted(labels, item)
            cuts = np.flatnonzero(np.diff(place)) + 1
            yield place[np.append(0, cuts)], np.split(at, cuts)


def _add_up(histories: DataFrame, size: int, count: Callable[[Iterator[pd.DataFrame]], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of the ``size`` counts that each task makes, added up in steps on the executors."""
    parts = histories.mapInPandas(lambda batches: [pd.DataFrame({"n": [count(batches).tobytes()]})], "n binary")
    return parts.rdd.map(lambda row: np.frombuffer(row.n, np.int64)).treeAggregate(np.zeros(size, np.int64), np.add, np.add)


def _links(histories: DataFrame, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entities that have each item, and entities in which an item comes before another (or itself)."""
    size = len(labels)

    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        # The last column counts the entities that have the item at all.
        n = np.zeros((size, size + 1), np.int64)
        for here, times in _visits(batches, labels):
            first, last = (np.array([t[k] for t in times]) for k in (0, -1))
            n[np.ix_(here, here)] += first[:, None] < last
            n[here, size] += 1
        return n

    total = _add_up(histories, size * (size + 1), count).reshape(size, size + 1)
    return total[:, size], total[:, :size]


def _chains_of_three(histories: DataFrame, labels: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """First, second and third item of every chain whose two links are ``frequent``, and the entities that have it."""
    size = len(labels)
    around = [(np.flatnonzero(frequent[:, b]), np.flatnonzero(frequent[b])) for b in range(size)]
    ends = np.cumsum([0] + [len(before) * len(after) for before, after in around])

    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        n = np.zeros(ends[-1], np.int64)
        part = [n[ends[b] : ends[b + 1]].reshape(len(before), len(after)) for b, (before, after) in enumerate(around)]
        for here, times in _visits(batches, labels):
            first, last = np.full(size, NEVER), np.full(size, -NEVER)
            first[here], last[here] = ([t[k] for t in times] for k in (0, -1))
            for b, at in zip(here.tolist(), times):
                before, after = around[b]
                # The earliest visit of b after each first item leaves most room for the third.
                middle = np.append(at, NEVER)[np.searchsorted(at, first[before], "right")]
                part[b] += middle[:, None] < last[after]
        return n

    n = _add_up(histories, int(ends[-1]), count)
    none = [np.zeros(0, np.int64)]
    first = np.concatenate(none + [np.repeat(before, len(after)) for before, after in around])
    third = np.concatenate(none + [np.tile(after, len(before)) for before, after in around])
    return first, np.repeat(np.arange(size), np.diff(ends)), third, n


def frequent_chains(events: DataFrame, min_support: int = 2, min_confidence: int = 10) -> DataFrame:
    """Chains of two or three items, each at a later time than the one before, with their share of entities.

    ``events`` has entity, item (int) and at (timestamp); rows with a null are
    left out, but their entity counts. Both limits are whole percentages, of all
    entities and of the entities with the chain without its last item; a chain
    exactly on a limit stays. Returns first, second, third (null for chains of
    two), n, support (percent) and confidence (share).
    """
    entities = events.agg(F.count_distinct("entity")).first()[0]
    complete = events.select("entity", "item", F.unix_micros("at").alias("at")).dropna()
    visits = complete.groupBy("entity").agg(F.array_sort(F.collect_set(F.struct("item", "at"))).alias("visits"))
    histories = visits.select("visits.item", "visits.at").persist()
    labels = np.array(sorted(r.item for r in complete.select("item").distinct().collect()), np.int64)
    having, pairs = _links(histories, labels)
    frequent = (100 * pairs >= min_support * entities) & (pairs > 0)
    a, b = np.nonzero(frequent)
    first, second, third, n = _chains_of_three(histories, labels, frequent)
    histories.unpersist()
    rows = [(x, y, None, k, whole) for x, y, k, whole in zip(*(v.tolist() for v in (labels[a], labels[b], pairs[a, b], having[a])))]
    often = (100 * n >= min_support * entities) & (n > 0)
    first, second, third, n = (v[often] for v in (first, second, third, n))
    rows += zip(*(v.tolist() for v in (labels[first], labels[second], labels[third], n, pairs[first, second])))
    chains = events.sparkSession.createDataFrame(rows, "first int, second int, third int, n long, shorter long")
    return chains.where(100 * F.col("n") >= min_confidence * F.col("shorter")).select(
        "first", "second", "third", "n", (100 * F.col("n") / entities).alias("support"), (F.col("n") / F.col("shorter")).alias("confidence"))
