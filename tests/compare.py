"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("s", bytes(v).decode("utf-8", "replace"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if v is None:
        return ("n", None)
    return ("s", str(v))


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((t, "" if v is None else (f"{v:020.6f}" if isinstance(v, float) else str(v))) for t, v in r)


def assert_same_rows(spark_rows, sql_rows, columns=None):
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"column counts differ: {len(x)} vs {len(y)}"
        for i, (u, v) in enumerate(zip(x, y)):
            if u[0] == "f" and v[0] == "f" and u[1] is not None and v[1] is not None:
                assert math.isclose(u[1], v[1], rel_tol=1e-6, abs_tol=1e-6), (columns and columns[i], x, y)
            else:
                assert u == v, f"column {columns[i] if columns else i}: {u} vs {v}\nspark {x}\nsql   {y}"
