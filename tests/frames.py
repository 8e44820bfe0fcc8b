"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "track_source",
    "track_messages",
    "envelope_batches",
    "raw_tracks",
    "lake_files",
    "catalog_partitions",
    "catalog_columns",
]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bytes | bytearray):
        return ("b", bytes(v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if v is None:
        return ("0",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", v)


def _close(a, b, rel=1e-9) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple(
        (x[0], round(x[1], 6)) if x[0] == "f" and not math.isinf(x[1]) else x for x in row
    )


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False, rel: float = 1e-9):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    assert len(s) == len(d), (len(s), len(d))
    if not ordered:
        s.sort(key=lambda r: repr(_key(r)))
        d.sort(key=lambda r: repr(_key(r)))
    for a, b in zip(s, d):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
