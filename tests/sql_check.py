"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["users", "conferences", "registrations", "feedbacks", "auth_sessions",
          "api_requests", "code_events", "session_events", "metric_samples", "access_log"]


def duck(root: str, sql: str):
    """Column names and rows of ``sql`` over the tables of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def normalized(names: list[str], records, columns: list[str]) -> list[tuple]:
    index = [names.index(c) for c in columns]
    return sorted((tuple(_norm(rec[i]) for i in index) for rec in records), key=repr)


def assert_same(spark_df, root: str, sql: str):
    got_names = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    want_names, want = duck(root, sql)
    assert sorted(got_names) == sorted(want_names), (got_names, want_names)
    a = normalized(got_names, got, got_names)
    b = normalized(want_names, want, got_names)
    if a != b:
        sa, sb = set(a), set(b)
        missing = [r for r in b if r not in sa][:5]
        extra = [r for r in a if r not in sb][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; missing {missing}; extra {extra}")
