"""Byte-pair encoding of whole texts with a public vocabulary, and decoding.

A word's neighbouring pairs stand as the leaves of a segment tree, valued by
merge rank and position. The root is the leftmost pair of the lowest rank; each
merge updates three leaves and their ancestors, so a word of n bytes takes
n log n steps however long it is.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.sources.tables import read_table

# How the vocabulary's texts are cut into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Memory for remembered words, old and recent; one takes about ENTRY_BYTES beside its letters and ids.
CACHE_BYTES = 120_000_000
ENTRY_BYTES = 220
LONGEST_CACHED = 64


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else one from code 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    further = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(further)) for b in range(256)]


class BytePairs:
    """A byte-level vocabulary in the tokenizers library's JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        letters = _byte_letters()
        self.byte_ids = [vocabulary[x] for x in letters]
        self.ranks = {vocabulary[a] << 32 | vocabulary[b]: rank for rank, (a, b) in enumerate(content["model"]["merges"])}
        self.merged = [vocabulary[a + b] for a, b in content["model"]["merges"]]
        value = {x: b for b, x in enumerate(letters)}
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.bytes = {i: bytes(value[x] for x in token) for token, i in vocabulary.items() if token not in self.special}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.cut_special = re.compile("(" + "|".join(sorted(map(re.escape, self.special), key=len, reverse=True)) + ")")
        self.find_words = regex.compile(WORDS).findall
        # Ids of single words, and of what follows a space up to the next one; the older half of both is dropped in time.
        self.words: tuple[dict, dict] = ({}, {})
        self.spaced: tuple[dict, dict] = ({}, {})
        self.held = 0

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word, by always merging the leftmost pair of the lowest rank."""
        ids = [self.byte_ids[b] for b in word]
        n = len(ids)
        if n < 2:
            return ids
        rank, merged = self.ranks.get, self.merged
        depth = (n - 2).bit_length()
        top = 1 << depth
        none = len(merged) << depth
        pairs = [rank(a << 32 | b, len(merged)) << depth for a, b in zip(ids, ids[1:])]
        tree = [none] * top + [value + i if value < none else none for i, value in enumerate(pairs)] + [none] * (top - n + 1)
        for k in range(top - 1, 0, -1):
            a, b = tree[2 * k], tree[2 * k + 1]
            tree[k] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (root := tree[1]) < none:
            i = root & (top - 1)
            j = after[i]
            after[i] = far = after[j]
            ids[i] = new = merged[root >> depth]
            ids[j] = -1
            here = below = above = top + i
            tree[here] = none
            if j < n - 1:  # the last token has no leaf
                above = top + j
                tree[above] = none
            if far < n:
                before[far] = i
                if (found := rank(new << 32 | ids[far], -1)) >= 0:
                    tree[here] = (found << depth) + i
            if (left := before[i]) >= 0:
                below = top + left
                found = rank(ids[left] << 32 | new, -1)
                tree[below] = (found << depth) + left if found >= 0 else none
            while here > 1:  # the three leaves soon share their ancestors
                here, below, above = here >> 1, below >> 1, above >> 1
                a, b = tree[2 * here], tree[2 * here + 1]
                if below != here:
                    x, y = tree[2 * below], tree[2 * below + 1]
                    tree[below] = x if x < y else y
                if above != here:
                    x, y = tree[2 * above], tree[2 * above + 1]
                    tree[above] = x if x < y else y
                tree[here] = a if a < b else b
        return [x for x in ids if x >= 0]

    def _remember(self, caches: tuple[dict, dict], new: str, ids: bytes) -> None:
        if len(new) > LONGEST_CACHED:
            return
        caches[0][new] = ids
        self.held += ENTRY_BYTES + 2 * len(new) + len(ids)
        if 2 * self.held > CACHE_BYTES:
            for recent, older in (self.words, self.spaced):
                older.clear()
                older.update(recent)
                recent.clear()
            self.held = 0

    def _of_words(self, part: str) -> bytes:
        """Ids of a text without special tokens, word by word."""
        ids = []
        for word in self.find_words(part):
            found = self.words[0].get(word)
            if found is None:
                found = self.words[1].get(word) or np.array(self.merge(word.encode()), "<i4").tobytes()
                self._remember(self.words, word, found)
            ids.append(found)
        return b"".join(ids)

    def _of_text(self, part: str) -> bytes:
        """Ids of a text without special tokens. Words never reach past a space that follows ink, so that is where to cut."""
        first, *rest = part.split(" ")
        ids = list(map(self.spaced[0].get, rest))
        if None in ids or first[-1:].isspace() or not first:
            if not first or first[-1:].isspace() or "" in rest:
                return self._of_words(part)
            for k, piece in enumerate(rest):
                if ids[k] is None:
                    if piece[-1].isspace():
                        return self._of_words(part)
                    ids[k] = self.spaced[0].get(piece) or self.spaced[1].get(piece) or self._of_words(" " + piece)
                    self._remember(self.spaced, piece, ids[k])
        return self._of_words(first) + b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit little-endian numbers; a special token's name becomes its id."""
        parts = self.cut_special.split(text)
        return b"".join([np.array([self.special[x]], "<i4").tobytes() if k % 2 else self._of_text(x) for k, x in enumerate(parts)])

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens by name; ids outside the vocabulary give nothing."""
        return b"".join([self.bytes.get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary(path: str) -> BytePairs:
    """The vocabulary with the words it remembers, kept by a worker from one task to the next."""
    return BytePairs(path)


def encode(path: str, text: str = "text") -> Column:
    """Token ids of a text (array of int); a null or empty text has none. ``path`` must be readable by all tasks."""

    @F.arrow_udf("array<int>")
    def token_ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = vocabulary(path)
        for column in columns:
            ids = [pairs.encode(x.as_py() or "") for x in column]
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return token_ids(text)


def decode(path: str, ids: str = "ids") -> Column:
    """The text of an array of token ids; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def token_text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = vocabulary(path)
        for column in columns:
            ends = np.cumsum([0, *column.value_lengths().fill_null(0).to_pylist()])
            flat = column.flatten().to_numpy()
            yield pa.array([pairs.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return token_text(ids)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256. ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = read_table(spark, data_dir, "documents").select("doc_id", encode(path).alias("ids"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(path), 256).alias("decoded_sha256"),
    )
