"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["movies", "ratings", "bids", "incidents", "officers", "posts", "zip_population", "text_lines"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_rows, duck_rows, ordered: bool = False) -> tuple[bool, str]:
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"row {i} width differs: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or abs(float(u) - float(v)) > 1e-6 * max(1.0, abs(float(v))):
                    return False, f"row {i}: {x} vs {y}"
            elif u != v:
                return False, f"row {i}: {x} vs {y}"
    return True, ""


def check(df, base_dir: str, sql: str, ordered: bool = False):
    got = df.collect()
    want = duck(base_dir).execute(sql).fetchall()
    ok, why = rows_equal(got, want, ordered)
    assert ok, why
    return got
