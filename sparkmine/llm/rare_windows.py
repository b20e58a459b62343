"""Document fingerprints from a text's least probable byte windows.

Every window of 64 bytes is ranked by the entropy of its bytes: the more varied,
the less likely it recurs elsewhere. Each run of 64 windows votes for its rarest;
windows with enough votes are the text's features. Their hashes go into Bloom
filters of 2,048 bits, a new one after every 160 features. Fingerprints are alike
as far as their filters share more bits than chance would make them share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmine.llm.text_bytes import mix, powers, slices

WINDOW = 64
VOTES = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
LANES = 4096
# Whole numbers, so that a window's entropy does not depend on where it stands.
_TERM = np.round(1024 * np.arange(1, WINDOW + 2) * np.log2(np.arange(1, WINDOW + 2))).astype(np.int32)
_STEP = np.diff(np.concatenate([[0, 0], _TERM[1:]])).astype(np.int32)


def evenness(data: np.ndarray) -> np.ndarray:
    """Sum of c log c over the byte counts c of the window at every position: small if its entropy is high.

    Many stretches of the data slide their windows side by side, each with its own byte counts.
    """
    stretch = max(WINDOW, -(-len(data) // LANES))
    lanes = -(-len(data) // stretch)
    padded = np.zeros(lanes * stretch + WINDOW, np.uint8)
    padded[: len(data)] = data
    columns = np.lib.stride_tricks.as_strided(padded, (stretch + WINDOW, lanes), (1, stretch)).astype(np.int32)
    columns += np.arange(lanes, dtype=np.int32) * 256
    counts = np.zeros(lanes * 256, np.uint8)
    total = np.zeros(lanes, np.int32)
    out = np.empty((stretch, lanes), np.int32)
    for t in range(stretch + WINDOW):
        if t >= WINDOW:
            out[t - WINDOW] = total
            gone = columns[t - WINDOW]
            left = counts[gone] - 1
            counts[gone] = left
            total -= _STEP[left]
        came = columns[t]
        had = counts[came]
        counts[came] = had + 1
        total += _STEP[had]
    return out.T.reshape(-1)[: len(data)]


def filters(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The chained Bloom filters of each text."""
    lengths = np.diff(offsets)
    # Gaps between texts keep windows and votes of one text out of the next.
    starts = offsets[:-1] + 2 * WINDOW * np.arange(1, len(lengths) + 1)
    spaced = np.zeros(int(offsets[-1]) + 2 * WINDOW * (len(lengths) + 1), np.uint8)
    spaced[np.arange(len(data)) + np.repeat(starts - offsets[:-1], lengths)] = data
    windows = np.where(lengths > 0, np.maximum(lengths - WINDOW + 1, 1), 0)
    at = np.arange(windows.sum()) + np.repeat(starts - np.cumsum(windows) + windows, windows)
    rank = np.full(len(spaced), np.iinfo(np.int64).max)
    rank[at] = evenness(spaced)[at].astype(np.int64) << 32 | at
    for k in (1, 2, 4, 8, 16, 32):
        rank[:-k] = np.minimum(rank[:-k], rank[k:])
    chosen = rank[rank < np.iinfo(np.int64).max] & 0xFFFFFFFF
    votes = np.bincount(chosen, minlength=1)
    feature = np.flatnonzero(votes >= VOTES)

    up, down = powers(len(spaced))
    total = np.zeros(len(spaced) + 1, np.uint64)
    np.cumsum((spaced.astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
    hashes = mix((total[feature + WINDOW] - total[feature]) * down[feature])
    owner = np.searchsorted(starts, feature, "right") - 1
    amount = np.bincount(owner, minlength=len(lengths))
    chain = -(-amount // FILTER_FEATURES)
    first = np.cumsum(chain) - chain
    nth = np.arange(len(feature)) - np.repeat(np.cumsum(amount) - amount, amount)
    place = (first[owner] + nth // FILTER_FEATURES) * FILTER_BITS
    bits = np.zeros(int(chain.sum()) * FILTER_BITS, bool)
    for k in range(5):
        bits[place + (hashes >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits).tobytes()
    size = FILTER_BITS // 8
    return [packed[size * a : size * (a + n)] for a, n in zip(first, chain)]


def fingerprints(texts: pa.Array) -> list[str]:
    """Each text's filters in hexadecimal; equal texts have equal ones, a null or empty text an empty one."""
    return [x.hex() for data, offsets in slices(texts) for x in filters(data, offsets)]


def fingerprint(text: str = "text") -> Column:
    """The fingerprint of a text column."""

    @F.arrow_udf("string")
    def digest(column: pa.Array) -> pa.Array:
        return pa.array(fingerprints(column), pa.string())

    return digest(text)


def shared_bits(one: str | None, other: str | None) -> float:
    """Likeness of two fingerprints from 0 to 1.

    Each filter of the shorter chain is held against its best match in the
    other. Overlap counts from what chance gives two filters so full.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    few, many = sorted((one, other), key=lambda x: (len(x), x))
    a, b = (np.unpackbits(np.frombuffer(bytes.fromhex(x), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for x in (few, many))
    full_a, full_b = a.sum(axis=1), b.sum(axis=1)
    chance = np.outer(full_a, full_b) / FILTER_BITS
    most = np.minimum.outer(full_a, full_b)
    score = np.clip((a @ b.T - chance) / np.maximum(most - chance, 1), 0, 1).max(axis=1)
    return float(score @ full_a / full_a.sum())


def likeness(one: str, other: str) -> Column:
    """Likeness of two fingerprint columns from 0 to 1; two empty ones are equal, an empty and a full one share nothing."""

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([shared_bits(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())

    return alike(one, other)
