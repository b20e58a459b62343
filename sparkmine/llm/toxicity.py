"""Toxicity scores: sparse logistic regression over hashed word n-grams, learnt with FTRL-proximal.

A text's features are its distinct words, their first four and six bytes (so
that endings matter less), word pairs and pairs that skip one word, hashed into
2**22 places. FTRL-proximal gives each place its own learning
rate and keeps most weights at exactly zero, so the model that every task
receives is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.samples import id_remainder, labelled_texts
from sparkmine.llm.text_bytes import mix, slices, words
from sparkmine.sources.tables import read_table

PLACES_LOG2 = 22
TRAIN_ROWS = 16_000


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Place and text number of every word, word start, neighbouring pair and pair that skips a word."""
    shift = np.uint64(64 - PLACES_LOG2)
    hashes, _, owner, *stems = words(data, offsets, (4, 6))
    yield hashes >> shift, owner
    for k, stem in enumerate(stems, 1):
        yield mix(stem + np.uint64(k)) >> shift, owner
    for gap, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        same = owner[gap:] == owner[:-gap]
        yield mix(hashes[:-gap] * np.uint64(factor) + hashes[gap:])[same] >> shift, owner[gap:][same]


def _distinct(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, place) pairs in text order."""
    key = np.unique(np.concatenate([(own.astype(np.int64) << PLACES_LOG2) | at.astype(np.int64) for at, own in parts]))
    return key >> PLACES_LOG2, key & ((1 << PLACES_LOG2) - 1)


def fit_ftrl(
    texts: list[np.ndarray], labels: np.ndarray, passes: int = 3, rate: float = 1.0, l1: float = 3.0, l2: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Learn from texts given as arrays of distinct places; returns the places with a weight, and the weights."""
    gradient, squares = np.zeros(1 << PLACES_LOG2), np.zeros(1 << PLACES_LOG2)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1.0 + np.sqrt(n)) / rate + l2))

    positive = (labels.sum() + 0.1) / (len(labels) + 1)
    bias = np.log(positive / (1 - positive))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for k in order.permutation(len(texts)):
            at = texts[k]
            z, n = gradient[at], squares[at]
            w = weights(z, n)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - labels[k]
            gradient[at] = z + error - (np.sqrt(n + error * error) - np.sqrt(n)) / rate * w
            squares[at] = n + error * error
    kept = np.flatnonzero(np.abs(gradient) > l1)
    return np.append(kept, -1), np.append(weights(gradient[kept], squares[kept]), bias)


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAIN_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Fit on at most ``rows`` labelled texts, in one task; the last weight (place -1) is the constant.

    Without labelled rows the model holds only a constant that calls every text clean.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            marks.append(batch.column("label").to_numpy())
            for data, offsets in slices(batch.column("text")):
                own, at = _distinct(list(features(data, offsets)))
                texts += np.split(at, np.searchsorted(own, np.arange(1, len(offsets) - 1)))
        place, weight = fit_ftrl(texts, np.concatenate([np.zeros(0), *marks]))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(weight)], names=["place", "weight"])

    model = labelled_texts(docs, labels, label, rows).mapInArrow(fit, "place long, weight double").toPandas()
    if not len(model):
        return np.array([-1]), np.array([np.log(0.1 / 0.9)])
    return model["place"].to_numpy(), model["weight"].to_numpy()


def toxicity(spark: SparkSession, model: tuple[np.ndarray, np.ndarray], text: str = "text") -> Column:
    """Probability from 0 to 1 that a text is toxic; a null or empty text gets the model's constant."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place, weight = shared.value
        table = np.zeros(1 << PLACES_LOG2, np.float32)
        table[place[:-1]] = weight[:-1]
        for column in columns:
            out = []
            for data, offsets in slices(column):
                found = []
                for at, own in features(data, offsets):
                    hit = np.flatnonzero(table[at])
                    found.append((at[hit], own[hit]))
                own, at = _distinct(found)
                out.append(np.bincount(own, table[at], minlength=len(offsets) - 1) + weight[-1])
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *out]), -30, 30))))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is never learnt from.

    Columns: doc_id, held_out, score, predicted (1 from a score of 0.5).
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = learn(docs, labels.where(id_remainder("doc_id", 5) != 0))
    return docs.select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), toxicity(spark, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
