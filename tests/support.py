"""Comparison helpers: a Spark result against DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

from sluice.tables import RAW_TABLES


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "is_finite"):  # Decimal
        return ("f", float(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if v is None:
        return ("null",)
    return ("v", v)


def _sort_key(row):
    return tuple((t[0], repr(t[1:])) for t in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_equal(left, right, ordered=False, rel=1e-9):
    left = [tuple(_norm(v) for v in r) for r in left]
    right = [tuple(_norm(v) for v in r) for r in right]
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs: {a} vs {b}"
    return True, ""


def assert_matches_sql(df, data_dir, sql, ordered=False, rel=1e-9):
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    ok, msg = rows_equal(got, expected, ordered=ordered, rel=rel)
    assert ok, msg
