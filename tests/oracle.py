"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(folder):
        con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, folder: str, sql: str) -> None:
    """The Spark DataFrame and the SQL give the same columns and multiset of rows."""
    got_cols = df.columns
    got = [tuple(r) for r in df.collect()]
    want_cols, want = duckdb_rows(folder, sql)
    assert got_cols == want_cols, (got_cols, want_cols)
    g, w = normalise(got), normalise(want)
    if g != w:
        extra = [r for r in g if r not in w][:5]
        missing = [r for r in w if r not in g][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; extra {extra}; missing {missing}")
