"""Helpers to compare a Spark job's rows with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["tweet", "user_docs", "feed_lines", "avatar_status", "search_requests"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """Empty string when both hold the same columns and the same multiset of rows."""
    (sc, sr), (dc, dr) = spark_result, duck_result
    if list(sc) != list(dc):
        return f"columns differ: {sc} vs {dc}"
    a, b = Counter(sr), Counter(dr)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in "
            f"DuckDB; e.g. spark {only_s} duckdb {only_d}")
