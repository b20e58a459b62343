"""Deterministic keys: seeded uniforms from a hash and natural-order sort keys.

``rand(seed)`` depends on how rows fall into partitions, so a sample or split
drawn with it changes when the data is re-partitioned. These uniforms depend
only on the seed and the row's key, so any cluster layout gives the same draw:
u = (first 8 hex digits of md5('<seed>:<key>') + 0.5) / 2^32.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_uniform(key, seed: int = 12345, *extra) -> Column:
    """Uniform in (0, 1) from md5 of '<seed>:<key>[:<extra>...]' (extras are text or columns)."""
    parts = [F.lit(str(seed)), _as_col(key).cast("string")] + [
        e.cast("string") if isinstance(e, Column) else F.lit(str(e)) for e in extra
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(TWO_32)


def hash_normal(key, seed: int = 12345) -> Column:
    """Standard normal by Box-Muller over two hash uniforms of the key."""
    u1 = hash_uniform(key, seed)
    u2 = hash_uniform(key, seed, "2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def natural_sort_key(col) -> Column:
    """array<string> sort key: digit runs compare by value (then length), other runs as text.

    A digit run becomes '0' + its significant-digit count (6 wide) + the digits
    + its full length (6 wide). The leading '0' keeps a digit run on the same
    side of any non-digit text that a digit character would be, so comparing
    the arrays element by element gives the natural order.
    """
    runs = F.regexp_extract_all(_as_col(col), F.lit(r"(\d+|\D+)"), 1)

    def encode(tok: Column) -> Column:
        digits = F.regexp_replace(tok, r"^0+", "")
        return F.when(
            tok.rlike(r"^\d"),
            F.concat(
                F.lit("0"),
                F.lpad(F.length(digits).cast("string"), 6, "0"),
                digits,
                F.lpad(F.length(tok).cast("string"), 6, "0"),
            ),
        ).otherwise(tok)

    return F.transform(runs, encode)
