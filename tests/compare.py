"""Row comparison between Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("call_log", "id_history", "frames", "cursor_log", "registry_entries", "polls")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the data root, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - _EPOCH
        return ("ts", (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return repr(tuple((type(x).__name__ == "tuple" and x[0] == "f" and ("f", round(x[1], 4))) or x for x in row))


def _close(a, b, rel=1e-6):
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "f" and b[0] == "f":
        return a[1] == b[1] or abs(a[1] - b[1]) <= rel * max(1.0, abs(a[1]), abs(b[1]))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, (int,)):
        return abs(a[1] - b) <= rel * max(1.0, abs(b))
    if isinstance(b, tuple) and b and b[0] == "f" and isinstance(a, (int,)):
        return abs(b[1] - a) <= rel * max(1.0, abs(a))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, duck_rows, ordered=False, rel=1e-6, limit=5):
    """None when equal (as multisets, or in order), else a short description."""
    if len(spark_rows) != len(duck_rows):
        sa, sb = sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)
        only_a = [r for r in sa if r not in sb][:limit]
        only_b = [r for r in sb if r not in sa][:limit]
        return f"row counts differ: spark={len(spark_rows)} duck={len(duck_rows)}; spark-only {only_a}; duck-only {only_b}"
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = duck_rows if ordered else sorted(duck_rows, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None
