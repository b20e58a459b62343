"""Texts of an Arrow batch as one byte array, and their words as 64-bit hashes.

Working on the bytes of many texts at once keeps the cost per word at a few
nanoseconds and the memory at a small multiple of one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``size`` bytes.

    Yields the bytes of a run and the offsets of its texts (one more than
    texts). A null text counts as empty; a text longer than ``size`` comes alone.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def words(data: np.ndarray, offsets: np.ndarray, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hash, first byte and text number of every word, A-Z in lower case; then the hashes of its first bytes.

    Words are runs of bytes other than space and the control characters 9 to 13.
    ``stems`` lists how many bytes to hash, a shorter word whole.
    """
    n = len(data)
    if not n:
        return (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)) + len(stems) * (np.zeros(0, np.uint64),)
    solid = ~_SPACE[data]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | border[1:-1]
    closes[:-1] &= ~solid[1:] | border[1:-1]
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER[data] * up, out=total[1:])
    ends = [stops, *(np.minimum(stops, starts + k) for k in stems)]
    hashes = [mix((total[end] - total[starts]) * down[starts]) for end in ends]
    return hashes[0], starts, np.searchsorted(offsets, starts, "right") - 1, *hashes[1:]
