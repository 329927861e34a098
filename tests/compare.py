"""Order-free comparison of a Spark result with DuckDB reference rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "serve_frames",
    "lap_frames",
    "stat_revisions",
    "commentary_log",
    "knowledge_docs",
    "heartbeats",
    "api_requests",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "__float__") and not isinstance(value, str):
        return round(float(value), digits)
    return value


def normalise(rows, digits: int = 9) -> list:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same(spark_rows, duck_rows, digits: int = 9) -> None:
    left = normalise(spark_rows, digits)
    right = normalise(duck_rows, digits)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first difference:\n spark {a}\n duck  {b}"
