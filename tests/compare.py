"""Compare a Spark result with the same question answered by DuckDB SQL.

Rows are compared as multisets after normalising values: decimals and
integers exactly, doubles to a relative tolerance, timestamps as UTC
instants. Column names and order must match.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("app_users", "shop_orders", "user_events", "ab_assignments", "ab_conversions")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, int):
        return ("i", v)
    return v


def _rows_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _rows_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, tuple) and isinstance(y, tuple) and x and y and x[0] == "f" and y[0] == "f":
            if not math.isclose(x[1], y[1], rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple) and x and y and {x[0], y[0]} <= {"f", "i", "dec"}:
            if not math.isclose(float(x[1]), float(y[1]), rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same(df, con, sql):
    """Assert Spark DataFrame ``df`` equals DuckDB ``sql`` as a multiset of rows."""
    duck_cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == duck_cols, f"columns differ: {df.columns} vs {duck_cols}"
    got = _rows_spark(df)
    want = _rows_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    c_got, c_want = Counter(got), Counter(want)
    if c_got == c_want:
        return
    only_got = sorted((c_got - c_want).elements(), key=repr)
    only_want = sorted((c_want - c_got).elements(), key=repr)
    unmatched = []
    for g in only_got:
        for i, w in enumerate(only_want):
            if _close(g, w):
                only_want.pop(i)
                break
        else:
            unmatched.append(g)
    assert not unmatched and not only_want, (
        f"{len(unmatched)} rows differ; first spark-only: {unmatched[:3]}; first duckdb-only: {only_want[:3]}"
    )
