"""Packing token sequences into training windows with the sum-of-squares rule.

Each task packs its own documents online. Full windows are cut from long
documents; the rest of a document goes where it leaves the counts of partly
filled windows most even: to the fill level that minimises the sum of their
squares. When a task ends, its partly filled windows are poured together, and
the last of them is cut at powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from sparkmine.sources.tables import read_table

WINDOW = 2048
CACHED_WORDS = 800_000
# How the vocabulary cuts a lower-case ASCII word before merging.
RUNS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9]+").findall
PRINTS = re.compile(rb"[!-~]*").fullmatch
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Token ids of texts as little-endian 32-bit numbers, remembering the ids of words.

    The vocabulary must drop white space, so that the ids of a text are those of
    its words, one after the other, ignore the case of letters, cut words into
    runs of letters, single digits and runs of signs, mark the ends of runs, and have special tokens
    whose names begin with ``<|``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Runs of lower-case ASCII need no normalising and no further cutting.
        self.of_runs = Tokenizer(self.tokenizer.model)
        self.of_runs.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.mark_id, self.mark = next((i, x.content) for i, x in self.tokenizer.get_added_tokens_decoder().items())
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of further words."""
        runs = {w: RUNS(w.lower()) for w in words if PRINTS(w) and b"<|" not in w}
        new = [run for run in set(chain.from_iterable(runs.values())) if run not in self.known]
        ids = np.array(self.of_runs.encode_batch_fast([b" ".join(new).decode()])[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        ids = ids.tobytes()
        self.known.update(zip(new, (ids[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        for word, parts in runs.items():
            self.known[word] = b"".join(map(self.known.__getitem__, parts))
        # Further words stand between special tokens, which part a text before anything else happens.
        other = [w for w in words - runs.keys() if b"<|" not in w]
        ids = self._ids("".join([w.decode() + self.mark for w in other]))
        ends = (4 * np.flatnonzero(ids == self.mark_id)).tolist()
        ids = ids.tobytes()
        self.known.update(zip(other, (ids[a + 4 : b] for a, b in zip([-4, *ends], ends)), strict=True))
        for word in words.difference(runs, other):
            self.known[word] = self._ids(word.decode()).tobytes()

    def encode(self, text: bytes) -> bytes:
        if b"<|" not in text:  # names of special tokens count only as written
            text = text.lower()
        words = text.replace(b"\n", b" ").split(b" ")
        parts = list(map(self.known.get, words))
        if None in parts:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            self._learn({w for w in words if w not in self.known})
            parts = map(self.known.__getitem__, words)
        return b"".join(parts)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The vocabulary with the words it remembers, kept by a worker from one task to the next."""
    return WordIds(path)


class SquaresPacker:
    """Windows being filled, by fill level; ``place`` returns the window and offset of a piece."""

    def __init__(self, window: int):
        self.window = window
        self.count = np.zeros(window + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """The window whose level change gives the smallest sum of squared counts; of equal ones the fullest."""
        count, top = self.count, self.window - length
        cost = count[length:] - count[: top + 1] + 1  # half the change, a constant aside
        cost[0] = count[length]
        if top:
            cost[top] = -count[top]
        cost = np.where(count[: top + 1] > 0, cost, np.iinfo(np.int64).max)
        cost[0] = count[length]
        level = top - int(np.argmin(cost[::-1]))
        if level:
            sequence = self.open[level].pop()
            count[level] -= 1
        else:
            sequence = self.opened
            self.opened += 1
        if level + length < self.window:
            self.open[level + length].append(sequence)
            count[level + length] += 1
        return sequence, level


def _pack(path: str, window: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_ids(path), SquaresPacker(window)
        base = TaskContext.get().partitionId() << 40
        waiting: dict[int, list[tuple]] = {}  # the pieces of partly filled windows
        ready: list[tuple] = []

        def give(doc: int | None, start: int, ids: bytes, tokens: int, sequence: int, offset: int) -> None:
            ready.append((doc, start, len(ids) // 4, crc32(ids), tokens, base + sequence, offset))

        def flush() -> pa.RecordBatch:
            columns = zip(*ready) if ready else [[]] * 7
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[x.split()[0] for x in PIECES.split(", ")])
            ready.clear()
            return batch

        for batch in batches:
            texts = batch.column("text").fill_null("").cast(pa.large_string()).cast(pa.large_binary())
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts):
                ids = words.encode(text.as_py()) + end
                tokens = len(ids) // 4
                rest = tokens - tokens % window
                for start in range(0, rest, window):
                    give(doc, start, ids[4 * start : 4 * (start + window)], tokens, packer.opened, 0)
                    packer.opened += 1
                if rest < tokens:
                    sequence, offset = packer.place(tokens - rest)
                    waiting.setdefault(sequence, []).append((doc, rest, ids[4 * rest :], tokens, sequence, offset))
                    if offset + tokens - rest == window:
                        for piece in waiting.pop(sequence):
                            give(*piece)
            yield flush()

        # Pour the partly filled windows together; their last one ends at powers of two.
        left = sum(len(piece[2]) // 4 for pieces in waiting.values() for piece in pieces)
        room = offset = 0
        for doc, start, ids, tokens, *_ in (piece for pieces in waiting.values() for piece in pieces):
            while ids:
                if not room:
                    room, offset = min(window, 1 << left.bit_length() - 1), 0
                    packer.opened += 1
                cut = ids[: 4 * room]
                give(doc, start, cut, tokens, packer.opened, offset)
                size = len(cut) // 4
                ids, start, offset, room, left = ids[4 * room :], start + size, offset + size, room - size, left - size
        yield flush()

    return run


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = 1) -> DataFrame:
    """Deal the tokens of all documents, each closed by ``end_id``, to sequences of at most ``window``.

    ``vocabulary`` is a tokenizers file that every task can read; ``window`` is a power of two.
    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids_crc32, doc_tokens, sequence_id and offset within the sequence.
    Null and empty texts are a single end token; rows with repeated or null ids
    are documents of their own.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(vocabulary, window, end_id), PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
