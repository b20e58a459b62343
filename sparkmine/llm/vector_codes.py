"""Vector compression by product codes: each part of a vector is replaced by the number of the nearest codebook entry.

Codebooks are fitted by Lloyd's rounds in which parts live with their entry:
rows are partitioned by (position, entry, salt), and the salt spreads a popular
entry over many tasks. In every round the residents of an entry give its new
value, every task compares its residents with the new codebook, and only the
parts that change entry move. The others stay where they are, so later rounds,
in which few parts change, hardly shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.ordering import join_null_safe
from sparkmine.session import checkpoint_dir
from sparkmine.sources.tables import read_table

HOME_ROWS = 250_000  # residents of one (position, entry, salt), roughly
COMPARED_AT_ONCE = 1 << 20
BROADCAST_ROWS = 1_000_000


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each integer part, the first of equals, and its squared distance."""
    entry, far = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
    step = max(1, COMPARED_AT_ONCE // max(1, book.size))
    for at in range(0, len(parts), step):
        apart = ((parts[at : at + step, None, :] - book) ** 2).sum(axis=2)
        best = apart.argmin(axis=1)
        entry[at : at + step], far[at : at + step] = best, apart[np.arange(len(best)), best]
    return entry, far


def _assigned(residents: DataFrame, books: np.ndarray) -> DataFrame:
    """Residents with their nearest entry now, its squared distance and whether they must move."""
    shared = residents.sparkSession.sparkContext.broadcast(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            position = batch.column("position").to_numpy()
            parts = batch.column("part").flatten().to_numpy().reshape(batch.num_rows, -1)
            entry, far = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
            for p in np.unique(position):
                here = position == p
                entry[here], far[here] = nearest_entries(parts[here], shared.value[p])
            moves = entry != batch.column("entry").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("position"), batch.column("part"), pa.array(entry), pa.array(far), pa.array(moves)],
                names=["row", "position", "part", "entry", "far", "moves"])

    return residents.select("row", "position", "part", "entry").mapInArrow(
        assign, "row long, position int, part array<long>, entry int, far long, moves boolean")


def _means(residents: DataFrame, books: np.ndarray) -> np.ndarray:
    """Componentwise floor(sum / count) of every entry's residents; entries without residents stay."""
    sums = residents.groupBy("position", "entry").agg(F.count("*").alias("n"), F.array(
        *[F.sum(F.get("part", F.lit(k))) for k in range(books.shape[2])]).alias("total")).collect()
    books = books.copy()
    for r in sums:
        books[r["position"], r["entry"]] = [total // r["n"] for total in r["total"]]
    return books


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Product codes of vectors (vec_id, label, embedding) and the codebooks [position, entry, component].

    Components become integers, floor(scale x component). Codebooks start with
    the parts of the ``entries`` smallest ids; a table with fewer rows has fewer
    entries. Returns vec_id, label, code (two hex digits a part) and error, the
    summed squared distance. Vectors that are null, empty or hold null or
    non-finite numbers are left out, and so are those that cannot be cut into
    equal parts or whose length differs from that of the smallest id. Rows with
    repeated or null ids count on their own.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    sound = F.expr(f"size(embedding) > 0 and size(embedding) % {parts} = 0 and forall(embedding, x -> x is not null and not isnan(x)"
                   " and abs(x) < double('infinity'))")
    kept = vectors.where(sound).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "label",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("code")).checkpoint()
    first = [r["code"] for r in kept.orderBy(F.col("vec_id").asc_nulls_last(), "code").limit(entries).collect()]
    width = len(first[0]) // parts if first else 1
    first = [c for c in first if len(c) == width * parts]
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    kept = kept.where(F.size("code") == width * parts)

    salts = max(1, kept.count() // (HOME_ROWS * max(1, len(first))) + 1)
    home = ["position", "entry", F.pmod(F.xxhash64("row"), F.lit(salts))]
    cut = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("code", p * width + 1, width)))
    residents = kept.select("row", cut.alias("position", "part")).withColumn("entry", F.lit(-1))
    for k in range(rounds + 1):
        placed = _assigned(residents, books).checkpoint()
        if k < rounds:
            books = _means(placed, books)
            residents = placed.where("not moves").unionByName(placed.where("moves").repartition(*home))
    digits = F.lower(F.lpad(F.hex("entry"), 2, "0"))
    codes = placed.groupBy("row").agg(
        F.concat(*[F.max(F.when(F.col("position") == p, digits)) for p in range(parts)]).alias("code"), F.sum("far").alias("error"))
    return kept.select("row", "vec_id", "label").join(codes, "row").drop("row"), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, the error of each label, and a digest of the fitted codebooks."""
    codes, books = compress(read_table(spark, data_dir, "embeddings"))
    codes = codes.checkpoint()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).checkpoint()
    if by_label.count() <= BROADCAST_ROWS:
        by_label = F.broadcast(by_label)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_null_safe(codes, by_label, ["label"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
