"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "json_feed", "xml_feed", "canonical_feed", "content_catalog", "change_history", "batch_events", "item_events",
    "serving_rows", "search_requests", "id_requests", "write_outcomes",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, places: int = 6) -> list[tuple]:
    rel = con.sql(sql)
    out = []
    for r in rel.fetchall():
        vals = []
        for x in r:
            if isinstance(x, dict) and set(x) == {"key", "value"}:
                x = dict(zip(x["key"], x["value"]))
            vals.append(_norm(x, places))
        out.append(tuple(vals))
    return sorted(out, key=_key)


def assert_same(df, con, sql: str, places: int = 6) -> None:
    got = spark_rows(df, places)
    want = duck_rows(con, sql, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
