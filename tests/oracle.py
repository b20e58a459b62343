"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every ``<name>.parquet`` of ``data_dir`` visible as view ``<name>``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                    if os.path.isdir(path) else f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (date, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, np.ndarray)):
        return v.item()
    if isinstance(v, np.ndarray):
        return [_normal(x) for x in v.tolist()]
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_normal(v) for v in r) for r in df.itertuples(index=False, name=None)]

    def cell(x):
        if x is None:
            return (2, 0.0, "")
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (0, round(float(x), 6), "")
        return (1, 0.0, str(x))

    def key(r):
        return tuple(cell(x) for x in r)

    return sorted(rows, key=key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, data_dir: str, sql: str, rel: float = 1e-6) -> None:
    """The Spark frame and the SQL result hold the same rows, column for column, as multisets."""
    got = spark_df.toPandas()
    want = duckdb_frame(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
