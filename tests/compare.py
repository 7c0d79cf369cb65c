"""Helpers that compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("prompt_requests", "usage_records", "gate_log", "department_feed", "staff_feed",
          "audit_feed", "pii_match_feed", "documents", "conversations")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, duck_rows, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists (as multisets unless ``ordered``)."""
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = duck_rows if ordered else sorted(duck_rows, key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(same_value(p, q) for p, q in zip(x, y)):
            out.append(f"row {i}: spark {x} vs duckdb {y}")
            if len(out) >= limit:
                break
    return out
