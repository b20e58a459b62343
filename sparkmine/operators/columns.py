"""Column selection by name, prefix, numbered range and type, resolved against the schema."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _number(name: str, prefix: str) -> int | None:
    m = re.fullmatch(re.escape(prefix) + r"(\d+)", name, flags=re.IGNORECASE)
    return int(m.group(1)) if m else None


def resolve(df: DataFrame, spec: tuple) -> list[str]:
    """Columns named by one spec: ('name', n), ('range', prefix, lo, hi), ('prefix', p) or ('type', t)."""
    fields = df.schema.fields
    kind = spec[0]
    if kind == "name":
        return [f.name for f in fields if f.name.lower() == spec[1].lower()]
    if kind == "range":
        _, prefix, lo, hi = spec
        hits = [(n, f.name) for f in fields if (n := _number(f.name, prefix)) is not None and lo <= n <= hi]
        return [name for _, name in sorted(hits)]
    if kind == "prefix":
        hits = [f.name for f in fields if f.name.lower().startswith(spec[1].lower())]
        return sorted(hits, key=lambda c: (_number(c, spec[1]) is None, _number(c, spec[1]) or 0, c))
    if kind == "type":
        return [f.name for f in fields if f.dataType.simpleString() == spec[1]]
    raise ValueError(f"unknown column spec {spec!r}")


def select_columns(df: DataFrame, keep: Sequence[tuple], drop: Sequence[str] = (), rename: dict[str, str] | None = None) -> DataFrame:
    """Keep columns in spec order (each at most once), drop some, rename some: one ``select``."""
    rename = {k.lower(): v for k, v in (rename or {}).items()}
    dropped = {d.lower() for d in drop}
    chosen: list[str] = []
    for spec in keep:
        for c in resolve(df, spec):
            if c not in chosen and c.lower() not in dropped:
                chosen.append(c)
    return df.select(*[F.col(f"`{c}`").alias(rename.get(c.lower(), c)) for c in chosen])
