"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Both sides are reduced to multisets of normalised row tuples: timestamps to
naive UTC, floats rounded, nested values to tuples. Column order follows the
Spark result; the SQL must produce the same column names.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"SQL lacks columns {missing}; has {names}")
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def compare(df, con, sql: str) -> tuple[bool, str]:
    cols, got = spark_rows(df)
    want = sql_rows(con, sql, cols)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = list((got - want).items())[:3]
    lost = list((want - got).items())[:3]
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())}"
                   f"; only in spark: {extra}; only in sql: {lost}")
