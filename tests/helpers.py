"""Comparison helpers: DuckDB over the same Parquet tables, and multiset
equality of result rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "topic_messages", "segment_lists", "segment_lines", "segment_events",
    "record_drafts", "object_puts", "visitor_partials",
]


def duck(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, ndigits=6):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, ndigits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, ndigits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), ndigits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, ndigits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(got, expected, label=""):
    g, e = Counter(got), Counter(norm_rows(expected))
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(f"{label}: {sum((e-g).values())} missing e.g. {missing}; {sum((g-e).values())} extra e.g. {extra}")


def norm_rows(rows):
    return [tuple(norm(x) for x in r) for r in rows]


def assert_matches_sql(df, sql, tables_dir, label=""):
    cols, expected = duck(sql, tables_dir)
    assert df.columns == cols, f"{label}: columns {df.columns} != {cols}"
    assert_same_rows(rows_of(df), expected, label)
