"""Multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.{digits}g}")
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, tables_dir: str, digits: int = 9) -> int:
    cols, got = rows_of(spark_df)
    con = duck(tables_dir)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    assert cols == dcols, f"columns differ: {cols} vs {dcols}"
    g = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    w = Counter(tuple(_norm(v, digits) for v in r) for r in want)
    only_g = g - w
    only_w = w - g
    assert not only_g and not only_w, (
        f"{sum(only_g.values())} rows only in Spark, e.g. {list(only_g)[:3]}; "
        f"{sum(only_w.values())} only in SQL, e.g. {list(only_w)[:3]}"
    )
    return len(got)
