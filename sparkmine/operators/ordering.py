"""Order-dependent operators with explicit orderings.

Row order carries no meaning in Spark, so every operator here takes the
ordering it needs. Global numbering never funnels a fact table through one
task: rows are range-partitioned on the sort keys, the sorted layout is
checkpointed (so every later read sees the same layout, even after an executor
is lost), and each partition adds the row count of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_dir

OrderSpec = Sequence[str | Column]


def _cols(order: OrderSpec) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (keys taken from the left side)."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def sorted_layout(df: DataFrame, order: OrderSpec) -> DataFrame:
    """Range-partitioned, locally sorted and checkpointed copy with ``_pid`` and ``_mid``.

    ``_pid`` is the partition and ``_mid`` increases with the sort order inside
    it. The checkpoint fixes the layout so that every later job sees the same
    rows in the same partitions.
    """
    checkpoint_dir(df.sparkSession)
    keys = _cols(order)
    laid = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    laid = laid.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    return laid.checkpoint(eager=True)


def row_index(df: DataFrame, order: OrderSpec, name: str = "row_number") -> DataFrame:
    """Gap-free 1-based row number under ``order`` (ties broken by the order given).

    The rows before each partition come from a table with one row per
    partition, which joins as a broadcast.
    """
    fixed = sorted_layout(df, order)
    sizes = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    earlier = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    shift = sizes.select("_pid", (F.coalesce(earlier, F.lit(0)) - F.col("_m0") + 1).alias("_shift"))
    numbered = fixed.join(F.broadcast(shift), "_pid").withColumn(name, (F.col("_mid") + F.col("_shift")).cast("long"))
    return numbered.drop("_pid", "_mid", "_shift")


def _join_carry(rows: DataFrame, chunks: DataFrame, by: Sequence[str], carry: dict[str, Column]) -> DataFrame:
    """Add to ``rows`` what earlier chunks of their group hand on; null in a group's first chunk.

    ``chunks`` has one row per partition and group, ``carry`` expressions over
    it. Groups are contiguous in the sorted layout, so only the first group of
    a partition can have an earlier chunk: at most one row per partition is
    handed on, and it joins as a broadcast.
    """
    place = Window.partitionBy(*by).orderBy("_pid")
    handed = chunks.select("_pid", *by, F.row_number().over(place).alias("_chunk"), *[c.alias(n) for n, c in carry.items()])
    return join_null_safe(rows, F.broadcast(handed.where("_chunk > 1").drop("_chunk")), ["_pid", *by], "left")


def running_sums(df: DataFrame, by: Sequence[str], order: OrderSpec, values: dict[str, Column]) -> DataFrame:
    """Cumulative sums per group under ``order``, without putting a whole group in one task.

    Rows are range-sorted on (by, order) and checkpointed, so a hot group spans
    several partitions. Sums run inside each (partition, group) chunk, and each
    chunk adds the totals of the same group's earlier chunks.
    """
    fixed = sorted_layout(df, [*by, *order])
    chunk = Window.partitionBy("_pid", *by).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = fixed
    for name, v in values.items():
        out = out.withColumn(name, F.sum(v).over(chunk))
    totals = fixed.groupBy("_pid", *by).agg(*[F.sum(v).alias(f"_t_{n}") for n, v in values.items()])
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    joined = _join_carry(out, totals, by, {f"_c_{n}": F.sum(f"_t_{n}").over(before) for n in values})
    for n in values:
        joined = joined.withColumn(n, F.col(n) + F.coalesce(F.col(f"_c_{n}"), F.lit(0)))
    return joined.drop("_pid", "_mid", *[f"_c_{n}" for n in values])


def lag_values(df: DataFrame, by: Sequence[str], order: OrderSpec, cols: dict[str, str]) -> DataFrame:
    """Previous row's value of each column within its group (null on a group's first row).

    Chunked like ``running_sums``: the first row of a chunk takes the last row
    of the same group's previous chunk.
    """
    fixed = sorted_layout(df, [*by, *order])
    chunk = Window.partitionBy("_pid", *by).orderBy("_mid")
    out = fixed.withColumn("_first", F.row_number().over(chunk) == 1)
    for name, src in cols.items():
        out = out.withColumn(name, F.lag(src).over(chunk))
    lasts = fixed.groupBy("_pid", *by).agg(*[F.max_by(src, "_mid").alias(f"_l_{n}") for n, src in cols.items()])
    previous = Window.partitionBy(*by).orderBy("_pid")
    joined = _join_carry(out, lasts, by, {f"_p_{n}": F.lag(f"_l_{n}").over(previous) for n in cols})
    for n in cols:
        joined = joined.withColumn(n, F.when(F.col("_first"), F.col(f"_p_{n}")).otherwise(F.col(n)))
    return joined.drop("_pid", "_mid", "_first", *[f"_p_{n}" for n in cols])


def carry_forward(df: DataFrame, by: Sequence[str], order: OrderSpec, name: str, value: str) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` of the group up to and including each row (an as-of lookup)."""
    fixed = sorted_layout(df, [*by, *order])
    upto = Window.partitionBy("_pid", *by).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = fixed.withColumn(name, F.last(value, ignorenulls=True).over(upto))
    lasts = fixed.groupBy("_pid", *by).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_mid"))).alias("_latest"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    joined = _join_carry(out, lasts, by, {"_carried": F.last("_latest", ignorenulls=True).over(before)})
    return joined.withColumn(name, F.coalesce(name, "_carried")).drop("_pid", "_mid", "_carried")


def sessions(df: DataFrame, by: Sequence[str], at: Column, max_gap: float, name: str = "session") -> DataFrame:
    """Number the runs of each group's rows: a row more than ``max_gap`` after the previous one starts the next run.

    ``at`` is a numeric position such as a time in seconds. Runs have no
    greatest length: each partition numbers its own rows, and a group that
    spans partitions goes on from the number reached before. Rows without a
    position belong to their group's first run.
    """
    fixed = sorted_layout(df.withColumn("_at", at), [*by, "_at"])
    chunk = Window.partitionBy("_pid", *by).orderBy("_mid")
    apart = F.coalesce(F.col("_at") - F.lag("_at").over(chunk) > max_gap, F.lit(False)).cast("int")
    local = fixed.withColumn("_apart", apart).withColumn(name, F.sum("_apart").over(chunk.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = local.groupBy("_pid", *by).agg(F.min("_at").alias("_from"), F.max("_at").alias("_to"), F.max(name).alias("_runs"))
    place = Window.partitionBy(*by).orderBy("_pid")
    opens = F.coalesce(F.col("_from") - F.lag("_to").over(place) > max_gap, F.lit(False)).cast("int")
    chunks = chunks.withColumn("_opens", opens)
    reached = F.sum(F.col("_runs") + F.col("_opens")).over(place.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_runs")
    joined = _join_carry(local, chunks, by, {"_reached": reached})
    number = F.col(name) + F.coalesce(F.col("_reached"), F.lit(0)) + 1
    return joined.withColumn(name, number.cast("int")).drop("_pid", "_mid", "_at", "_apart", "_reached")


def top_k(df: DataFrame, order: OrderSpec, k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows of a sort, numbered 1..k (TakeOrderedAndProject, no full sort)."""
    keys = _cols(order)
    head = df.orderBy(*keys).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("int"))


def first_per_group(df: DataFrame, by: Sequence[str], order: OrderSpec) -> DataFrame:
    """Whole first row of each group under ``order``."""
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def block_id(df: DataFrame, order: OrderSpec, size: int = 10, name: str = "block") -> DataFrame:
    """Group number ceil(row number / size) under ``order``."""
    indexed = row_index(df, order, "_row")
    return indexed.withColumn(name, F.ceil(F.col("_row") / F.lit(size)).cast("long")).drop("_row")


def take_positions(df: DataFrame, order: OrderSpec, positions: Sequence[int]) -> DataFrame:
    """Rows at the given 1-based ordinals, in list order (seq), repeats allowed."""
    spark = df.sparkSession
    wanted = spark.createDataFrame(
        [(i + 1, int(p)) for i, p in enumerate(positions)], "seq int, position long"
    )
    indexed = row_index(df, order, "position")
    return wanted.join(indexed, "position", "inner")


def zip_rows(left: DataFrame, right: DataFrame, order_left: OrderSpec, order_right: OrderSpec) -> DataFrame:
    """Side by side by position, stopping at the shorter; shared columns take the right's value."""
    li = row_index(left, order_left, "position")
    ri = row_index(right, order_right, "position")
    shared = [c for c in li.columns if c in ri.columns and c != "position"]
    return li.drop(*shared).join(ri, "position", "inner")
