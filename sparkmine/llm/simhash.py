"""Near-duplicate documents by SimHash, compared through bit planes.

Fingerprints within ``radius`` differing bits are linked. Fingerprints that may
link agree in at least two of ``radius + 2`` bit ranges, so each pair of ranges
deals them to small buckets. Within the buckets, bit plane b of 64 fingerprints
is one 64-bit number: one exclusive-or compares a fingerprint with 64 others,
carry-save counters add up the differing bits, and a block is dropped as soon as
all of it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.components import local_roots
from sparkmine.operators.components import components
from sparkmine.session import checkpoint_dir
from sparkmine.sources.tables import read_table

BITS = 64
ONES = np.uint64(2**64 - 1)
BLOCKS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1 << 18


def text_fingerprint(data: bytes, shingle: int) -> int:
    """Majority bits over the hashes of a text's word shingles, repeats included."""
    words = data.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(min(shingle, len(words))))))
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(x, 42) for x in shingles]), np.uint8).reshape(-1, 8)
    share = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * share > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: str = "text", shingle: int = 3) -> Column:
    """SimHash of a text's lower-cased (A-Z) word shingles, as a long; 0 for a null text or one without words."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        binary = column.fill_null("").cast(pa.large_string()).cast(pa.large_binary())
        return pa.array([text_fingerprint(x.as_py(), shingle) for x in binary], pa.int64())

    return simhash(text)


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions i < j < ends[i] whose fingerprints differ in at most ``radius`` bits."""
    size = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, -(-size // 64) * 64), np.uint8)
    padded[:, :size] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    start = np.arange(1, size + 1)
    first, blocks = start // 64, np.where(ends > start, (ends - 1) // 64 - start // 64 + 1, 0)
    total = np.concatenate([[0], np.cumsum(blocks)])
    row = 0
    while row < size:
        stop = max(row + 1, int(np.searchsorted(total, total[row] + BLOCKS_AT_ONCE, "right")) - 1)
        who = np.repeat(np.arange(row, stop), blocks[row:stop])
        block = first[who] + np.arange(total[row], total[stop]) - total[who]
        # Lanes of the block from i + 1 up to the end of the bucket.
        low, high = np.maximum(who + 1 - 64 * block, 0), np.minimum(ends[who] - 64 * block, 64)
        alive = (ONES << low.astype(np.uint64)) & (ONES >> (64 - high).astype(np.uint64))
        depth = max(1, int(radius).bit_length())
        # Counters start so far from zero that they overflow just beyond the radius.
        count = [np.full(len(who), ONES if (2**depth - 1 - radius) >> k & 1 else 0, np.uint64) for k in range(depth)]
        for bit in range(BITS):
            carry = planes[bit][block] ^ (np.uint64(0) - bits[who, bit].astype(np.uint64))
            for k in range(depth):
                count[k], carry = count[k] ^ carry, count[k] & carry
            alive &= ~carry
            if bit % 8 == 7:
                left = np.flatnonzero(alive)
                who, block, alive, count = who[left], block[left], alive[left], [c[left] for c in count]
        lanes = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") if len(alive) else np.zeros((0, 64))
        item, lane = np.nonzero(lanes)
        yield who[item], 64 * block[item] + lane
        row = stop


def _bucket_links(radius: int):
    """Links inside runs of rows with equal keys; a bucket goes on as few links that keep it connected."""

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        ends = np.searchsorted(keys, keys, "right")
        shared = np.flatnonzero((ends > np.arange(len(keys)) + 1) | np.append(False, keys[1:] == keys[:-1]))
        keys, prints = keys[shared], prints[shared]
        left, right = np.arange(0), np.arange(0)
        for a, b in close_pairs(prints, np.searchsorted(keys, keys, "right"), radius) if len(keys) else ():
            root = local_roots(len(keys), np.concatenate([left, a]), np.concatenate([right, b]))
            left = np.flatnonzero(root != np.arange(len(keys)))
            right = root[left]
        return pa.RecordBatch.from_arrays([pa.array(prints[left].view(np.int64)), pa.array(prints[right].view(np.int64))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            held.append((batch.column("bucket").to_numpy(), batch.column("print").to_numpy().view(np.uint64)))
            if sum(len(k) for k, _ in held) >= ROWS_AT_ONCE:
                keys, prints = (np.concatenate(x) for x in zip(*held))
                whole = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
                if whole:
                    yield links(keys[:whole], prints[:whole])
                held = [(keys[whole:], prints[whole:])]
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return run


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column print) within ``radius`` bits, directly or by others."""
    parts = radius + 2
    edges = [BITS * k // parts for k in range(parts + 1)]
    part = [F.shiftrightunsigned("print", edges[k]).bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1)) for k in range(parts)]
    keys = F.array(*[F.xxhash64(F.lit(10 * i + j), part[i], part[j]) for i, j in combinations(range(parts), 2)])
    return (
        prints.select("print", F.explode(keys).alias("bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_bucket_links(radius), "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document (doc_id, print, component_id).

    component_id is the smallest doc_id that links reach. Equal texts have equal
    fingerprints and are compared once, however many there are. Repeated ids keep
    their rows; a null id never names a group unless all of its ids are null.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint("text", shingle).alias("print")).checkpoint()
    groups = components(fingerprint_links(prints.select("print").distinct(), radius))
    lowest = prints.groupBy("print").agg(F.min("doc_id").alias("lowest"))
    named = lowest.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return prints.join(named.join(smallest, "component").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-copies among all documents: doc_id, fingerprint (16 hex digits), component_id."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
