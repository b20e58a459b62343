"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is the make-up of the line and of its
two neighbours; a transition weight lets neighbouring lines agree. A document's
quality is the mean of its lines' probabilities of being good, weighted by their
length. In training, every line carries its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.samples import id_remainder, labelled_texts
from sparkmine.llm.text_bytes import slices, words
from sparkmine.sources.tables import read_table

TRAIN_ROWS = 10_000
# Character kinds: other symbols, white space, lower case, upper case, digits, sentence marks, bars, bytes of non-ASCII letters.
_KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b" \t\r\n\v\f", range(97, 123), range(65, 91), range(48, 58), b".,;:'\"?()-", b"|", range(128, 256)), 1):
    _KIND[list(_bytes)] = _kind
KINDS = 8
WIDTH = 3 * (KINDS + 3) + 1


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, line lengths, and each text's first line."""
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    newline = np.flatnonzero(data == 10) + 1  # one that ends its text opens no further line
    starts = np.sort(np.concatenate([offsets[:-1], newline[~border[newline]]]))
    first = np.searchsorted(starts, offsets[:-1]) + np.arange(len(offsets) - 1) - np.searchsorted(offsets, offsets[:-1])
    lengths = np.diff(np.append(starts, len(data)))
    line = np.repeat(np.arange(len(starts)), lengths)
    counts = np.bincount(line * KINDS + _KIND[data], minlength=KINDS * len(starts)).reshape(-1, KINDS)
    hashes, at, owner = words(data, offsets)
    place = line[at] if len(at) else at
    again = np.zeros(len(at), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    n_words = np.bincount(place, minlength=len(starts))
    own = np.column_stack(
        [
            np.sqrt(counts / np.maximum(lengths, 1)[:, None]),
            np.bincount(place, again, minlength=len(starts)) / np.maximum(n_words, 1),
            np.log1p(lengths) / 8,
            np.minimum(lengths / np.maximum(n_words, 1), 40) / 10,
        ]
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    last = np.append(first[1:], len(starts)) - 1
    before[first], after[last] = own[first], own[last]  # at its ends a text is its own neighbour
    return np.column_stack([own, before, after, np.ones(len(own))]), lengths + 1.0, first


def _pass(log_odds: float | np.ndarray, change: np.ndarray) -> np.ndarray:
    """Log-odds that a line passes to its neighbour; ``change`` holds the weights of (from, to)."""
    return np.logaddexp(change[0, 1], log_odds + change[1, 1]) - np.logaddexp(change[0, 0], log_odds + change[1, 0])


def messages(unary: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of every line, all texts side by side."""
    size = np.diff(np.append(first, len(unary)))
    order = np.argsort(-size, kind="stable")
    start, size = first[order], size[order]
    forward, backward = unary.copy(), np.zeros_like(unary)
    active = np.searchsorted(-size, -np.arange(1, size.max(initial=0)), "left")
    for t, k in enumerate(active, 1):
        at = start[:k] + t
        forward[at] += _pass(forward[at - 1], change)
        at = start[:k] + size[:k] - 1 - t
        backward[at] = _pass(backward[at + 1] + unary[at + 1], change.T)
    return forward, backward


def fit_lines(x: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights that maximise the likelihood of the line labels; the last four are the transitions."""
    middle, spread = x[:, :-1].mean(axis=0), x[:, :-1].std(axis=0) + 1e-3
    x = np.column_stack([(x[:, :-1] - middle) / spread, x[:, -1]])  # equal scales, so that all weights learn alike
    weights = np.zeros(WIDTH + 4)
    slope, scale = np.zeros_like(weights), np.zeros_like(weights)
    truth = np.repeat(labels, np.diff(np.append(first, len(x))))
    later = np.ones(len(x), bool)
    later[first] = False
    later = np.flatnonzero(later)
    for t in range(1, rounds + 1):
        change = weights[WIDTH:].reshape(2, 2)
        unary = x @ weights[:WIDTH]
        forward, backward = messages(unary, first, change)
        gradient = np.empty_like(weights)
        gradient[:WIDTH] = x.T @ (truth - 1 / (1 + np.exp(-np.clip(forward + backward, -30, 30))))
        left, right = forward[later - 1], (unary + backward)[later]
        pair = np.stack([change[0, 0] + 0 * left, change[0, 1] + right, change[1, 0] + left, change[1, 1] + left + right])
        pair = np.exp(pair - pair.max(axis=0))
        seen = np.bincount(3 * truth[later].astype(int), minlength=4)
        gradient[WIDTH:] = seen - (pair / pair.sum(axis=0)).sum(axis=1)
        gradient = gradient / len(x) - 1e-4 * weights
        slope = 0.9 * slope + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        weights += 0.1 * (slope / (1 - 0.9**t)) / (np.sqrt(scale / (1 - 0.99**t)) + 1e-8)
    weights[: WIDTH - 1] /= spread
    weights[WIDTH - 1] -= weights[: WIDTH - 1] @ middle
    return weights


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAIN_ROWS) -> np.ndarray:
    """Fit on at most ``rows`` labelled texts, in one task.

    Without labelled rows, every line counts as good.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xs, firsts, marks, lines = [], [], [], 0
        for batch in batches:
            marks.append(batch.column("label").to_numpy())
            for data, offsets in slices(batch.column("text")):
                x, _, first = line_features(data, offsets)
                xs.append(x)
                firsts.append(first + lines)
                lines += len(x)
        if lines:
            weights = fit_lines(np.concatenate(xs), np.concatenate(firsts), np.concatenate(marks))
            yield pa.RecordBatch.from_arrays([pa.array([weights.tolist()])], names=["weights"])

    model = labelled_texts(docs, labels, label, rows).mapInArrow(fit, "weights array<double>").collect()
    if model:
        return np.array(model[0].weights)
    constant = np.zeros(WIDTH + 4)
    constant[WIDTH - 1] = 2.0
    return constant


def quality(spark: SparkSession, model: np.ndarray, text: str = "text") -> Column:
    """Length-weighted probability from 0 to 1 that a text's lines are good; a null text counts as one empty line."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = shared.value
        for column in columns:
            out = [np.zeros(0)]
            for data, offsets in slices(column):
                x, lengths, first = line_features(data, offsets)
                forward, backward = messages(x @ weights[:WIDTH], first, weights[WIDTH:].reshape(2, 2))
                good = 1 / (1 + np.exp(-np.clip(forward + backward, -30, 30)))
                out.append(np.add.reduceat(good * lengths, first) / np.add.reduceat(lengths, first))
            yield pa.array(np.concatenate(out))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a third of the ids is never learnt from.

    Columns: doc_id, held_out, score, predicted (1, good, from a score of 0.5).
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = learn(docs, labels.where(id_remainder("doc_id", 3) != 1))
    return docs.select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), quality(spark, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
