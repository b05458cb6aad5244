"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

TABLES = ("endpoints", "agents", "positional_requests", "named_requests", "deliveries", "replies", "fetch_state", "pages")


def duck(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def same_rows(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    left = Counter(tuple(_norm(r[c]) for c in columns) for r in spark_rows)
    right = Counter(tuple(_norm(x) for x in row) for row in duck_rows)
    if left == right:
        return True, ""
    only_l = list((left - right).items())[:5]
    only_r = list((right - left).items())[:5]
    return False, f"spark only: {only_l}\nduckdb only: {only_r}"
