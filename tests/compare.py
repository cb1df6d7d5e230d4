"""Order-free comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

DIGITS = 6


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, DIGITS)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "as_tuple"):  # Decimal
        return _norm(float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def assert_same(spark_df, con, sql: str) -> None:
    got = normalise(tuple(r) for r in spark_df.collect())
    res = con.execute(sql)
    want = normalise(res.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
