"""The main text of web pages: a bidirectional LSTM reads a page's blocks in order and decides on each.

A block is seen as the names on its path through the page, its hashed words, its
length and its share of links. Reading in both directions lets the whole page
bear on every decision: a short line is an article's heading above paragraphs
and a menu entry among links. The network is small, learns from composed pages,
and is copied to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.html_blocks import Block, page_blocks
from sparkmine.llm.page_layouts import Composer
from sparkmine.llm.text_bytes import slices, words
from sparkmine.sources.tables import read_table

NAME_PLACES_LOG2, WORD_PLACES_LOG2 = 11, 12
NAME_WIDTH, WORD_WIDTH, HIDDEN = 12, 6, 16
TRAIN_PAGES, BATCH = 6000, 48
READ_AT_ONCE = 1 << 15  # blocks, padding included


@lru_cache(maxsize=100_000)
def _name_places(path: tuple[str, ...]) -> np.ndarray:
    """Places of a path's names; those of the innermost elements count apart as well."""
    found = [name for element in path for name in element.split()] + [f"last {name}" for element in path[-1:] for name in element.split()]
    return np.array([crc32(name.encode()) >> (32 - NAME_PLACES_LOG2) for name in found or [""]])


class Inputs:
    """Blocks of several pages as places of names and words, a few measures, and page lengths."""

    def __init__(self, pages: list[list[Block]]):
        blocks = [b for page in pages for b in page]
        self.sizes = np.array([len(page) for page in pages], np.int64)
        names = [_name_places(b.path) for b in blocks]
        self.names, self.name_of = np.concatenate(names), np.repeat(np.arange(len(blocks)), [len(n) for n in names])
        hashed, owner, first = [], [], 0
        for data, offsets in slices(pa.array([b.text for b in blocks], pa.string())):
            found, _, of = words(data, offsets)
            hashed.append((found >> np.uint64(64 - WORD_PLACES_LOG2)).astype(np.int64))
            owner.append(of + first)
            first += len(offsets) - 1
        self.words, self.word_of = np.concatenate(hashed), np.concatenate(owner)
        length = np.array([len(b.text) for b in blocks])
        stops = np.array([b.text.count(".") + b.text.count(",") for b in blocks])
        self.per_word = 1 / np.maximum(np.bincount(self.word_of, minlength=len(blocks)), 1)[:, None]
        self.measures = np.column_stack([np.log1p(length) / 4, [b.linked for b in blocks], np.minimum(stops, 20) / 10])


def _summed(table: np.ndarray, places: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sum of the table's rows at each block's places."""
    return np.column_stack([np.bincount(owner, table[places, k], n) for k in range(table.shape[1])])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class BlockLabeller:
    """Weights of the network; ``logits`` labels pages and ``gradients`` learns from them."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        width = NAME_WIDTH + WORD_WIDTH + 3
        scaled = lambda *shape: rng.normal(size=shape) / np.sqrt(shape[0])
        self.weights = {"names": rng.normal(size=(1 << NAME_PLACES_LOG2, NAME_WIDTH)) * 0.3,
                        "words": np.zeros((1 << WORD_PLACES_LOG2, WORD_WIDTH)),
                        "out": scaled(2 * HIDDEN + width + 1, 1)}
        for way in ("on", "back"):
            self.weights[way] = scaled(width + HIDDEN + 1, 4 * HIDDEN)
            self.weights[way][-1, HIDDEN : 2 * HIDDEN] = 1.0  # remember at first

    def _layout(self, pages: Inputs) -> tuple[np.ndarray, np.ndarray]:
        """Step and page of every block."""
        page = np.repeat(np.arange(len(pages.sizes)), pages.sizes)
        return np.arange(len(page)) - np.repeat(np.cumsum(pages.sizes) - pages.sizes, pages.sizes), page

    def _read(self, x: np.ndarray, there: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each step in one direction. Beyond a page's end nothing is remembered."""
        w, (steps, pages, _) = self.weights[way], x.shape
        h, c = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN))
        states, kept = np.zeros((steps, pages, HIDDEN)), [None] * steps
        fed = x @ w[: x.shape[2]] + w[-1]
        for t in range(steps) if way == "on" else range(steps - 1, -1, -1):
            z = fed[t] + h @ w[x.shape[2] : -1]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = np.split(gates, 3, axis=1)
            before = h, c
            c = (f * c + i * new) * there[t]
            h = o * np.tanh(c)
            states[t], kept[t] = h, (*before, i, f, o, new, c)
        return states, kept

    def _forward(self, pages: Inputs) -> tuple:
        n = len(pages.measures)
        flat = np.column_stack([_summed(self.weights["names"], pages.names, pages.name_of, n),
                                _summed(self.weights["words"], pages.words, pages.word_of, n) * pages.per_word, pages.measures])
        step, page = self._layout(pages)
        x, there = np.zeros((pages.sizes.max(), len(pages.sizes), flat.shape[1])), np.zeros((pages.sizes.max(), len(pages.sizes), 1))
        x[step, page], there[step, page] = flat, 1.0
        ways = {way: self._read(x, there, way) for way in ("on", "back")}
        seen = np.column_stack([ways["on"][0][step, page], ways["back"][0][step, page], flat, np.ones(n)])
        return (seen @ self.weights["out"])[:, 0], seen, x, there, step, page, ways

    def logits(self, pages: Inputs) -> np.ndarray:
        """Above 0 for every block that belongs to the main text."""
        return self._forward(pages)[0]

    def gradients(self, pages: Inputs, marks: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss and its gradient."""
        score, seen, x, there, step, page, ways = self._forward(pages)
        loss = float(np.mean(np.logaddexp(0, score) - marks * score))
        error = ((_sigmoid(score) - marks) / len(marks))[:, None]
        grads, dx = {"out": seen.T @ error}, np.zeros_like(x)
        dseen, width = error @ self.weights["out"].T, x.shape[2]
        for k, way in enumerate(("on", "back")):
            w, grad = self.weights[way], np.zeros_like(self.weights[way])
            dstates = np.zeros((*x.shape[:2], HIDDEN))
            dstates[step, page] = dseen[:, k * HIDDEN : (k + 1) * HIDDEN]
            dh, dc = np.zeros(dstates.shape[1:]), np.zeros(dstates.shape[1:])
            for t in range(len(x) - 1, -1, -1) if way == "on" else range(len(x)):
                h0, c0, i, f, o, new, c = ways[way][1][t]
                dh = dh + dstates[t]
                far = np.tanh(c)
                dc = (dc + dh * o * (1 - far * far)) * there[t]
                dz = np.column_stack([dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * far * o * (1 - o), dc * i * (1 - new * new)])
                grad[:width] += x[t].T @ dz
                grad[width:-1] += h0.T @ dz
                grad[-1] += dz.sum(axis=0)
                dx[t] += dz @ w[:width].T
                dh, dc = dz @ w[width:-1].T, dc * f
            grads[way] = grad
        flat = dx[step, page] + dseen[:, 2 * HIDDEN : -1]
        for name, places, owner, share in (("names", pages.names, pages.name_of, flat[:, :NAME_WIDTH]),
                                           ("words", pages.words, pages.word_of, flat[:, NAME_WIDTH:-3] * pages.per_word)):
            size = len(self.weights[name])
            grads[name] = np.column_stack([np.bincount(places, column[owner], size) for column in share.T])
        return loss, grads


@lru_cache(maxsize=1)
def learn(pages: int = TRAIN_PAGES, seed: int = 1, rate: float = 0.01) -> BlockLabeller:
    """Fit the labeller on composed pages with Adam steps; the same arguments give the same weights."""
    composer, model = Composer(seed), BlockLabeller()
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    steps = max(1, pages // BATCH)
    for t in range(1, steps + 1):
        made = [composer.page() for _ in range(BATCH)]
        made = [(b, m) for b, m in ((page_blocks(html), marks) for html, marks in made) if b]
        _, grads = model.gradients(Inputs([b for b, _ in made]), np.concatenate([m for _, m in made]).astype(float))
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            move = first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)
            model.weights[k] -= rate * min(1.0, 2 * (1 - t / (steps + 1))) * move
        model.weights["words"] *= 0.98  # words that tell nothing drift around 0
    return model


def main_texts(model: BlockLabeller, pages: list[str | None]) -> list[str]:
    """The main text of each page, one line per block."""
    texts = [""] * len(pages)
    blocks = [page_blocks(html) for html in pages]
    order = sorted((k for k in range(len(pages)) if blocks[k]), key=lambda k: len(blocks[k]))
    at = 0
    while at < len(order):  # pages of similar lengths are read together
        to = at + 1
        while to < len(order) and len(blocks[order[to]]) * (to + 1 - at) <= READ_AT_ONCE:
            to += 1
        some = order[at:to]
        marks = model.logits(Inputs([blocks[k] for k in some])) > 0
        first = 0
        for k in some:
            texts[k] = "\n".join(b.text for b, main in zip(blocks[k], marks[first : first + len(blocks[k])]) if main)
            first += len(blocks[k])
        at = to
    return texts


def main_text(spark: SparkSession, model: BlockLabeller, html: str = "html") -> Column:
    """The article of a page without menus, headers, footers, side columns, notices, adverts, forms and comments.

    Character references are decoded, white space within a block is one space,
    and blocks are joined by line breaks. A page without an article, and a null
    one, gives an empty text.
    """
    shared = spark.sparkContext.broadcast(model.weights)

    @F.arrow_udf("string")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local = BlockLabeller()
        local.weights = shared.value
        for column in columns:
            out, some, held = [], [], 0
            for html in column:
                some.append(html.as_py())
                held += len(some[-1] or "")
                if held > 4_000_000:
                    out += main_texts(local, some)
                    some, held = [], 0
            yield pa.array(out + main_texts(local, some), pa.string())

    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text(spark, learn()).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
