"""Helpers that compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((0, "") if x is None else (1, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in row)


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def differences(df, data_dir, sql):
    """A list of problems (empty when the DataFrame equals the SQL result as a multiset)."""
    got = sorted((norm(tuple(r)) for r in df.collect()), key=sort_key)
    cols, rows = duckdb_rows(data_dir, sql)
    want = sorted((norm(tuple(r)) for r in rows), key=sort_key)
    problems = []
    if cols != df.columns:
        problems.append(f"columns {df.columns} != {cols}")
    if len(got) != len(want):
        problems.append(f"{len(got)} rows != {len(want)} rows")
    for a, b in zip(got, want):
        if not same(a, b):
            problems.append(f"first differing row: {a} != {b}")
            break
    return problems
