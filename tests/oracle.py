"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("email_log", "phone_log", "name_log", "email_requests", "phone_requests", "name_requests",
          "wire_records", "schema_registry", "profile_batches")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, dict):
        return (2, tuple((k, _norm(x)) for k, x in sorted(v.items())))
    if hasattr(v, "asDict"):
        return (2, tuple((k, _norm(x)) for k, x in sorted(v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return (4, v.replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return (4, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (5, bytes(v).hex())
    if isinstance(v, bool):
        return (6, v)
    if isinstance(v, int):
        return (1, v)
    return (7, str(v))


def rows_of_spark(df, columns):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out)


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n got  {g}\n want {w}"
