"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("transactions", "transaction_posts", "export_lines", "report_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, key_cols=None, rel=1e-9):
    """Rows must match as multisets; floats within a relative tolerance."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel_ = con.sql(sql)
    want_cols = rel_.columns
    assert [c.lower() for c in want_cols] == [c.lower() for c in cols], (want_cols, cols)
    want = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    if key_cols:
        idx = [cols.index(k) for k in key_cols]
        got.sort(key=lambda r: _key([r[i] for i in idx]))
        want.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"\nspark:  {g}\nduckdb: {w}"
